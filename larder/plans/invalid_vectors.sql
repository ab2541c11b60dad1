SELECT id, CASE WHEN features IS NULL THEN 'null_vector' WHEN len(features) <> 7 THEN 'wrong_length' WHEN list_bool_or(list_transform(features, lambda e: e IS NULL)) THEN 'null_element' WHEN list_bool_or(list_transform(features, lambda e: isnan(e))) THEN 'nan_element' END AS reason FROM product_vectors WHERE reason IS NOT NULL
