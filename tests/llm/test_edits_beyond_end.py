"""Edits of a made-up text that lie beyond its end."""

from tidewater.llm.tokens import recount_edited, with_token_tree


def test_edits_beyond_the_end_keep_their_order(spark):
    docs = spark.sql("SELECT 'xxxxx' AS text, array(named_struct('start', 7, 'end', 7, 'text', 'A'), named_struct('start', 9, 'end', 12, 'text', 'BBBBB')) AS edits")
    edited = recount_edited(with_token_tree(docs))
    fresh = with_token_tree(edited.select("text")).first()
    assert fresh.text == "xxxxxABBBBB" and edited.first().n_tokens == fresh.n_tokens
