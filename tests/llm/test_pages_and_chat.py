"""Web pages and conversations, made up for the tests."""

from __future__ import annotations

import random
from itertools import product

import pytest
from larder.llm.chat import conversation_digests, format_conversations, read_turns, unescape
from larder.llm.main_text import PLAIN_WEIGHTS, extract_main_text, main_text, minimum_cut
from pyspark.sql import functions as F


def test_minimum_cut_is_cheapest():
    rng = random.Random(1)
    for _ in range(60):
        size = rng.randint(1, 7)
        towards = [rng.uniform(-3, 3) for _ in range(size)]
        ties = [(a, b, rng.uniform(0, 2)) for a in range(size) for b in range(a + 1, size) if rng.random() < 0.5]

        def cost(kept):
            apart = sum(s for a, b, s in ties if kept[a] != kept[b])
            return apart + sum(abs(t) for t, k in zip(towards, kept) if (t > 0) != k)

        assert abs(cost(minimum_cut(towards, ties)) - min(map(cost, product([False, True], repeat=size)))) < 1e-9


PAGE = """<!doctype html><html><head><title>No</title><script>"</p>"</script></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>The &amp; title</h1><p><b>First&nbsp;line,<br>with  a break.<p>Short.</p><form><label>Mail</label></form>
<aside>Related things.</aside></article><section id="comments"><p>Reader comment, long and with commas.</p></section><footer>&copy; me</footer>"""


def test_article_without_what_surrounds_it(spark):
    wanted = "The & title\nFirst line, with a break.\nShort."
    schema = "page_id bigint, url string, html string, text string"
    rows = [(1, "u", PAGE, "clash"), (1, "u", PAGE, "clash"), (2, None, None, None), (3, "v", "", None), (4, "w", "<nav><a>x</a></nav>", None)]
    got = sorted((r.page_id, r.text) for r in extract_main_text(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, wanted), (1, wanted), (2, ""), (3, ""), (4, "")]
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []


def test_plain_page_is_told_by_its_text():
    story = "It was a long day, and the road went on, past the hills, until evening fell over the town."
    page = f"<div><a>Home</a></div><div><p>{story}</p><p>{story}</p></div><div><a>Imprint</a></div>"
    assert main_text(page, PLAIN_WEIGHTS) == f"{story}\n{story}"


def test_wrapped_pages_keep_their_article():
    story = "It was a long day, and the road went on, past the hills, until evening fell over the town."
    for body in (f"<article><h1>Title</h1><p>{story}<p>Short.</article>", f"<div><h1>Title</h1><p>{story}<p>{story}<p>Short.<p>{story}</div>"):
        plain = main_text(body, PLAIN_WEIGHTS)
        assert story in plain and "Short." in plain
        for start, end in (("<form id=page>", "</form>"), ("<div class='widget'>", "</div>")):
            page = f"<body>{start}<nav><a>Home</a></nav>{body}<footer><a>Imprint</a></footer>{end}</body>"
            assert main_text(page, PLAIN_WEIGHTS) == plain


#: Made-up prose as long and well written as the article's own.
PROSE = "It was a long day, and the road went on, past the hills, until evening fell over the town. " * 5
SURROUNDINGS = [
    ("<section id='comments'>", "</section>"), ("<div class='reader-comment'>", "</div>"), ("<aside>", "</aside>"),
    ("<div class='post-sidebar'>", "</div>"), ("<div class='ad'>", "</div>"), ("<div class='cookie-notice'>", "</div>"),
    ("<form>", "</form>"), ("<footer>", "</footer>"), ("<nav>", "</nav>"), ("<div class='related'>", "</div>"),
]


@pytest.mark.parametrize("start, end", SURROUNDINGS)
def test_declared_boilerplate_goes_however_well_written(start, end):
    told = [f"{PROSE}{n}." for n in range(4)]
    paragraphs = "".join(f"<p>{t}</p>" for t in told)
    other = f"{start}<p>{PROSE}</p><p>{PROSE}</p>{end}"
    wanted = "\n".join(told)
    for page in (f"<article>{paragraphs}</article>{other}", f"{other}<article>{paragraphs}</article>",
                 f"<article><p>{told[0]}</p>{other}{paragraphs[len(told[0]) + 7 :]}</article>",
                 f"<body class='has-sidebar'><div class='entry-content'>{paragraphs}</div>{other}</body>"):
        assert main_text(page, PLAIN_WEIGHTS) == wanted


def test_an_element_around_the_whole_page_is_no_boilerplate():
    page = f"<div class='newsletter'><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></div><footer><a>Imprint</a></footer>"
    assert main_text(page, PLAIN_WEIGHTS).count(PROSE.strip()) == 2


def test_conversations_read_back(spark):
    marks = ["<turn:", "</turn>", "\\", "\\\\<turn:user>", "\n</turn>\n", "hello", "", "É $1", "<turn:a>\n"]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "a>\nb", None]), rng.choice([None, "".join(rng.choices(marks, k=4))]), 0)
            for c in range(40) for t in range(rng.randint(1, 7))] + [(None, 1, "assistant", "lost", 0)]
    schema = "conv_id bigint, turn bigint, role string, text string, example int"
    examples = format_conversations(spark.createDataFrame(rows, schema))
    trained = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    found = examples.select("conv_id", "example", read_turns(F.col("text")).alias("turns"), trained.alias("reply"), "loss_chars").collect()
    for conv in {r[0] for r in rows}:
        said = [(r or "", t or "") for c, _, r, t, _ in rows if c == conv]
        own = sorted((r for r in found if r.conv_id == conv), key=lambda r: r.example)
        assert [tuple(t) for t in own[-1].turns] == said
        replies = [i for i, (role, _) in enumerate(said) if role == "assistant"]
        assert [r.reply for r in own][: len(replies)] == [said[i][1] for i in replies]
        assert [len(r.turns) for r in own][: len(replies)] == [i + 1 for i in replies]
        assert all(r.loss_chars == 0 for r in own[len(replies) :]) and len(own) <= len(replies) + 1
    assert conversation_digests(examples).count() == 41
    assert format_conversations(spark.createDataFrame([], schema)).collect() == []
