r"""Finding personal data: strict patterns, and boosted trees over a wider set of candidates.

Four patterns with checks (digits, ranges, checksum) always count. They take neighbouring numbers
for one, and so miss a card beside another number. Wider patterns therefore propose further
candidates: from every number on, each group of numbers that is written as a card, a phone or an IP
address is. Gradient-boosted trees rate a candidate by its format and the text before it; they learn from the
candidates of all documents, of which one is true if no further digits belong to it, which the trees are not
told. A kind's candidates are accepted from the score at which nearly all in a held-out half of the documents
are true. Accepted ones that are cut out of a longer number are left out all the same.

Everything runs as column expressions, the trees included. Patterns start only where a run of
their characters starts, or where the last match ended, and repeat without going back, so time
grows with the length of the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

STRICT = {
    EMAIL: r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    CARD: r"[0-9](?:[ -]?[0-9])++",
    PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Four numbers from 0 to 255, leading zeros allowed.
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"

WIDE_ADDRESS = r"(?:(?<![^\s@<>\"'(),;:])|\G)[^\s@<>\"'(),;:]++(?:@| ?[\[(]at[\])] ?)[^\s@<>\"'(),;:]++"
#: Where a number begins, and the digits from there on, to the end of a number, that may belong together.
NUMBER = r"(?<![0-9])(?=[0-9])"
TOGETHER = NUMBER + r"(?=((?:[0-9](?:[ ().,/-]{0,2}[0-9]){6,24}(?![0-9]))?))"
#: How cards and IP addresses begin; phones begin with a plus.
BEGINNING = r"^(?:[0-9]{16}|[0-9]{4}[ -][0-9]{4}[ -]|[0-9]+\.[0-9]+\.)"
#: Most characters of a candidate.
MOST_CHARS = 32
#: Fewest characters of a candidate.
LEAST_CHARS = 7
#: How a whole address or number of each kind is written, digits in their usual groups.
WRITTEN = {
    EMAIL: r"^[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++$",
    IP: IP_PARTS,
    CARD: r"^(?:[0-9]{16,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{1,3})?)$",
    PHONE: r"^\+(?:[0-9]{8,15}|(?=(?:[^0-9]*[0-9]){8,15}$)[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,8}\)?){1,5})$",
}
CUES = r"(?i)(?:tel|phone|call|mobile|fax|card|visa|mail|contact|address|ip)\W*$"
CONTEXT = 16

SPANS = "array<struct<kind:int,start:int,end:int,value:string,before:string,after:string>>"
FEATURES = ("kind", "digits", "length", "marks", "dots", "cue", "inside_word", "leading_zero")

#: Array elements handled at once. Appending to an array copies it, so long ones are built from blocks.
BLOCK = 256


def add_up(pieces: Column, begin: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The spans that ``add`` puts together from all ``pieces`` in order, starting with the state ``begin``.

    A state is a struct whose field ``spans`` holds the spans so far.
    """
    none = F.array().cast(SPANS)

    def block(pieces: Column, state: Column, start: Column) -> Column:
        inner = F.aggregate(F.slice(pieces, start, F.lit(BLOCK)), state.now.withField("spans", none), add)
        # Through an array of one, so that the block is added up once, however often its state is used.
        return F.get(F.transform(F.array(inner), lambda now: F.struct(now.alias("now"), F.array_append(state.done, now.spans).alias("done"))), 0)

    def whole(pieces: Column) -> Column:
        starts = F.when(F.size(pieces) > 0, F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
        state = F.struct(begin.alias("now"), F.array().cast(f"array<{SPANS}>").alias("done"))
        return F.aggregate(starts, state, lambda state, start: block(pieces, state, start), lambda state: F.flatten(state.done))

    # So that the pieces are cut once, not for every block.
    return F.get(F.transform(F.array(pieces), whole), 0)


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches of a pattern, leftmost first and not overlapping, with their places in characters."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(found: Column, piece: Column) -> Column:
        start = found.at + F.char_length(piece.gap)
        end = start + F.char_length(piece.value)
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece.value.alias("value"),
            F.right(piece.gap, F.lit(CONTEXT)).alias("before"), F.lit("").alias("after"),
        )
        return F.when(piece.value.isNull(), found).otherwise(
            F.struct(end.alias("at"), F.array_append(found.spans, span).alias("spans"))
        )

    return add_up(pieces, begin, add)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the digits' checksum is right: every second from the end is doubled."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def strict_spans(text: Column) -> Column:
    """The matches of the four strict patterns that pass their checks, by kind and start."""

    def valid(span: Column) -> Column:
        digits = digits_of(span.value)
        return (
            F.when(span.kind == EMAIL, True)
            .when(span.kind == IP, span.value.rlike(IP_PARTS))
            .when(span.kind == CARD, F.char_length(digits).between(16, 19) & passes_luhn(digits))
            .otherwise(F.char_length(digits).between(8, 15))
        )

    none = F.array().cast(SPANS)
    found = [
        F.when(text.contains("@"), matches(text, STRICT[EMAIL], EMAIL)).otherwise(none),
        *(F.when(text.rlike("[0-9]"), matches(text, STRICT[k], k)).otherwise(none) for k in (IP, CARD)),
        F.when(text.contains("+"), matches(text, STRICT[PHONE], PHONE)).otherwise(none),
    ]
    return F.filter(F.concat(*found), valid)


def number_spans(text: Column) -> Column:
    """Every group of neighbouring numbers that is written as a card, a phone or an IP address is.

    A plus before a number belongs to the groups that begin with it. ``after`` is what follows a group.
    """
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(SPANS).alias("spans"))
    parts = F.split(text, NUMBER, -1)
    # Text before the first number is a part without one.
    together = F.regexp_extract_all(text, F.lit(TOGETHER), F.lit(1))
    together = F.when(text.rlike("^[0-9]"), together).otherwise(F.concat(F.array(F.lit("")), together))
    pieces = F.arrays_zip(parts.alias("part"), together.alias("digits"))

    def add(found: Column, piece: Column) -> Column:
        plus = found.before.endswith("+")

        def until(end: Column) -> Column:
            value = F.concat(F.when(plus, "+").otherwise(""), F.substring(piece.digits, F.lit(1), end))
            kind = F.when(value.rlike(IP_PARTS), IP).when(plus, PHONE).otherwise(CARD)
            return F.struct(
                kind.alias("kind"), (found.at - plus.cast("int")).alias("start"), (found.at + end).alias("end"),
                value.alias("value"), F.regexp_replace(found.before, r"\+$", "").alias("before"),
                F.substring(piece.digits, end + 1, F.lit(2)).alias("after"),
            )

        ends = F.filter(
            F.sequence(F.least(F.char_length(piece.digits), F.lit(MOST_CHARS)), F.lit(LEAST_CHARS), F.lit(-1)),
            lambda end: F.substring(piece.digits, end, F.lit(2)).rlike("^[0-9](?:[^0-9]|$)"),
        )
        spans = F.filter(
            F.transform(ends, until),
            lambda s: is_written(s) & F.when(s.kind == CARD, passes_luhn(digits_of(s.value))).otherwise(True),
        )
        likely = (F.char_length(piece.digits) >= LEAST_CHARS) & (plus | piece.digits.rlike(BEGINNING))
        return F.struct(
            (found.at + F.char_length(piece.part)).alias("at"),
            F.right(F.concat(found.before, F.right(piece.part, F.lit(CONTEXT))), F.lit(CONTEXT)).alias("before"),
            F.when(likely, F.concat(found.spans, spans)).otherwise(found.spans).alias("spans"),
        )

    return add_up(pieces, begin, add)


def candidate_spans(text: Column) -> Column:
    """What might be personal data: anything like an address, and groups of numbers, which may overlap."""
    none = F.array().cast(SPANS)
    address = F.when(text.rlike(r"@|[\[(]at[\])]"), matches(text, WIDE_ADDRESS, EMAIL)).otherwise(none)
    return F.concat(address, F.when(text.rlike("[0-9]"), number_spans(text)).otherwise(none))


def is_written(span: Column) -> Column:
    """Whether a candidate is written as its kind is."""
    fits = F.lit(False)
    for kind, pattern in WRITTEN.items():
        fits = F.when(span.kind == kind, span.value.rlike(pattern)).otherwise(fits)
    return fits


def is_cut(span: Column) -> Column:
    """Whether a mark without a blank ties a candidate to further digits."""
    return span.after.rlike("^[.,/-][0-9]") | span.before.rlike("[0-9][.,/-]$")


def features(span: Column) -> list[Column]:
    """``FEATURES`` of a candidate: its format and the text before it."""
    letters = F.regexp_replace(span.value, "[^A-Za-z]", "")
    digits = F.char_length(digits_of(span.value))
    length = F.char_length(span.value)
    return [
        span.kind,
        digits,
        length,
        length - digits - F.char_length(letters),
        length - F.char_length(F.replace(span.value, F.lit("."), F.lit(""))),
        span.before.rlike(CUES).cast("int"),
        span.before.rlike("[A-Za-z0-9]$").cast("int"),
        span.value.startswith("0").cast("int"),
    ]


def overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda s: (s.start < span.end) & (span.start < s.end))


@dataclass(frozen=True)
class Redactor:
    """Boosted trees as nested ``(feature, threshold, left, right)`` or a leaf's value, and the
    least accepted score of each kind; None accepts no candidate."""

    trees: tuple[tuple[float, object], ...] = ()
    accepted: tuple[float | None, ...] = (None,) * len(KINDS)

    def rate(self, values: list[Column]) -> Column:
        """The score of a candidate with these ``FEATURES``."""

        def walk(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(values[feature] <= threshold, walk(left)).otherwise(walk(right))

        return sum((weight * walk(tree) for weight, tree in self.trees), F.lit(0.0))

    def accepts(self, span: Column) -> Column:
        limits = [(k, a) for k, a in enumerate(self.accepted) if a is not None]
        if not self.trees or not limits:
            return F.lit(False)
        least = F.lit(None).cast("double")
        for kind, limit in limits:
            least = F.when(span.kind == kind, limit).otherwise(least)
        return F.coalesce(self.rate(features(span)) >= least, F.lit(False))


def _tree(node):
    """A fitted tree's node as nested tuples."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def fit_redactor(docs: DataFrame, precision: float = 0.98, id_col: str = "doc_id", text_col: str = "text") -> Redactor:
    """Fit the trees and accepted scores on the candidates of all documents.

    Half of the documents, by a hash of their ids, fit the trees; the other half set, per kind, the least score
    from which on a share of ``precision`` is true. Candidates with equal features are one row that weighs as
    much as all of them, so the trees learn from a small table however many documents there are.
    """
    wide = candidate_spans(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    fits = F.xxhash64(F.col(f"`{id_col}`"), F.lit("half")) % 2 == 0
    rated = F.transform(
        "wide",
        lambda s: F.struct(
            *(f.cast("double").alias(name) for name, f in zip(FEATURES, features(s))),
            (~is_cut(s)).cast("double").alias("label"),
        ),
    )
    rows = docs.select(fits.alias("fits"), wide.alias("wide")).select("fits", F.inline(rated))
    rows = stored(rows.groupBy("fits", *FEATURES, "label").agg(F.count("*").cast("double").alias("weight")), "candidates")
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where("fits"))
    if table.select("label").distinct().count() < 2:
        return Redactor()
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=7, weightCol="weight").fit(table)
    trees = tuple(zip(map(float, model.treeWeights), (_tree(t._java_obj.rootNode()) for t in model.trees)))
    score = Redactor(trees).rate([F.col(name) for name in FEATURES])
    rest = rows.where("not fits").select(F.col("kind").cast("int").alias("kind"), score.alias("score"), "label", "weight")
    accepted: list[float | None] = [None] * len(KINDS)
    true, seen = [0.0] * len(KINDS), [0.0] * len(KINDS)
    counts = rest.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("weight")).alias("true"), F.sum("weight").alias("seen"))
    for row in sorted(counts.collect(), key=lambda r: -r.score):
        true[row.kind] += row.true
        seen[row.kind] += row.seen
        if true[row.kind] >= precision * seen[row.kind] and row.true >= precision * row.seen:
            accepted[row.kind] = row.score
    return Redactor(trees, tuple(accepted))


def find_private_data(docs: DataFrame, redactor: Redactor, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, strict, spans)`` for every row: strict matches, and those with accepted candidates.

    Both are arrays of ``(kind, start, end)`` by kind and start, in characters, ends exclusive;
    kinds are places in ``KINDS``. An accepted candidate that overlaps a strict match, or an
    accepted one before it, is left out. A null or empty text has none. Repeated rows give the same spans; extra columns are left out; an
    empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    found = rows.select(
        "doc_id", F.struct(strict_spans(text).alias("strict"), candidate_spans(text).alias("wide")).alias("found")
    )

    def places(spans: Column) -> Column:
        return F.sort_array(F.transform(spans, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))))

    def chosen(found: Column) -> Column:
        apart = F.filter(found.wide, lambda s: redactor.accepts(s) & ~is_cut(s) & ~overlaps(found.strict, s))
        spans = F.aggregate(
            apart, found.strict.cast(SPANS), lambda kept, s: F.when(overlaps(kept, s), kept).otherwise(F.array_append(kept, s))
        )
        return F.struct(places(found.strict).alias("strict"), places(spans).alias("spans"))

    # Through an array of one, so that the patterns run once however often their result is used.
    return found.select("doc_id", F.inline(F.transform(F.array("found"), chosen)))


def spell_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
