"""Main texts of pages, formatted conversations and vector search."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeledger.llm import chat, main_text, vector_search

# Pages made up for the tests.
MARKED = (
    "<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=/a>Menu one</a></li></ul></nav>"
    "<div class='ad'>Buy these many very cheap things right now</div><article><h1>Head &amp; line</h1><p><b>First  part\n of it.<br>"
    "<div class=\"share-buttons\">Share this</div><p>Second.</p><form>Your mail <input></form><p>Third one &lt;x&gt;.</p></article>"
    "<section id='comments'><p>I read this long article and like it very much</p></section><footer>&copy; us</footer></body></html>"
)
PLAIN = (
    "<body><div><a href=/1>One</a> <a href=/2>Two</a></div><div><p>Here is the text of the article, with many words in it.</p>"
    "<p>And here is some more of it, again with a lot of words.</p></div><div><ul><li><a href=/3>Next</a></li><li><a href=/4>Last</a></li></ul></div>"
)


def texts_of(spark, pages):
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    weights = main_text.fit_page_weights(table)
    return [r[1] for r in sorted(table.select("page_id", main_text.main_text(weights).alias("text")).collect())]


def test_main_texts(spark):
    odd = [None, "", "no markup at all", "<", "<p", "<nav>only a menu</nav>", "<script>never ends", "<article>" + "<p>a" * 20_000]
    found = texts_of(spark, [MARKED, PLAIN, *odd])
    assert found[0] == "Head & line\nFirst part of it.\nSecond.\nThird one <x>."
    assert found[1] == "Here is the text of the article, with many words in it.\nAnd here is some more of it, again with a lot of words."
    assert found[2:9] == ["", "", "no markup at all", "<", "", "", ""]
    assert found[9] == "\n".join("a" * 20_000)


def test_learnt_tags_find_the_text_of_unmarked_pages(spark):
    def page(i, tag):
        story = f"<h1>Story {i}</h1>" + "".join(f"<p>Line {j} of the story, told at some length.</p>" for j in range(2 + i % 5))
        return f"<body><div>Some words in front</div><{tag}>{story}</{tag}><div>Words that stand below every page</div></body>"

    found = texts_of(spark, [page(i, "article") for i in range(40)] + [page(i, "div") for i in range(40)])
    assert found[:40] == found[40:]
    assert found[1] == "Story 1\n" + "\n".join(f"Line {j} of the story, told at some length." for j in range(3))


def test_stray_end_tags_take_no_longer_than_others():
    blocks = main_text.read_blocks("<div>" * 100_000 + "</span>" * 100_000 + "end")
    assert [block.text for block in blocks] == ["end"] and len(blocks[0].tags) == 200_000


def test_no_pages(spark):
    assert texts_of(spark, []) == []


TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "a </s> b <|end|><\\|end|> [INST] [\\/INST]"), (1, 2, "assistant", None),
    (2, 1, "assistant", "second"), (2, 0, "us<|says|>er", "<<SYS>> first \\ <\\\\</SYS>> <s>\n"), (3, None, None, ""), (3, 4, "tool", "\U0001f600"),
    (4, 0, "user", "again"), (4, 0, "user", "again"),
]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    for key in (1, 2, 3, 4):
        own = sorted((t for t in TURNS if t[0] == key), key=lambda t: -1 if t[1] is None else t[1])
        every = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert got[key].n_turns == len(own) and got[key].turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    formatted = chat.format_conversations(turns).select("formatted").collect()
    assert not any(mark in r.formatted for r in formatted for mark in ("</s>", "[INST]", "[/INST]", "<<SYS>>"))
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_typed_parts(spark):
    parts = "array(named_struct('kind','text','text','see ','reference',null,'tokens',null), named_struct('kind','image','text',null,'reference','a.png','tokens',null), named_struct('kind','audio','text',null,'reference','b.wav','tokens',12))"
    turns = spark.range(1).selectExpr("id conv_id", "1 turn", "'user' role", f"{parts} parts")
    row = chat.format_conversations(turns).first()
    assert row.formatted == "<|role|>user<|says|>see <|image|><|audio|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 576), ("audio", "b.wav", 12)] and row.attachment_tokens == 588


def test_text_parts_do_not_join_into_control_strings(spark):
    # Parts made up so that only together they spell the template's marks.
    part = "named_struct('kind', {}, 'text', {}, 'reference', null, 'tokens', null)"
    parts = [("'text'", "'a <'"), ("'text'", "'|end|>'"), ("'end'", "null"), ("null", "'b ['"), ("'text'", "null"), ("'text'", "'INST]'")]
    turns = spark.range(1).selectExpr("id conv_id", "1 turn", "'user' role", f"array({', '.join(part.format(*p) for p in parts)}) parts")
    row = chat.format_conversations(turns).withColumn("turns", chat.read_turns(F.col("formatted"))).first()
    assert row.formatted == "<|role|>user<|says|>a <\\|end|><|other|>b [\\INST]<|end|>"
    assert [t.text for t in row.turns] == ["a <|end|><|other|>b [INST]"]


@pytest.mark.parametrize("spread", [1.0, 1e6])
def test_vector_search_matches_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, spread) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, rows[3][1]) for i in range(30)] + [(400, None), (401, [None] * 6), (402, [math.nan] * 6), (403, [math.inf] * 6), (404, [1.0, 2.0]), (None, [1.0] * 6)]
    found = vector_search.search_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 4 == 0)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and i < 400}
    want = set()
    for q in (i for i in whole if i % 4 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    got = [tuple(r) for r in found.collect()]
    assert set(got) == want and len(got) == len(want)


def test_score_bounds_leave_most_vectors_out():
    rng = np.random.default_rng(3)
    values = rng.normal(size=(4000, 64))
    values = np.floor(256 * values / np.linalg.norm(values, axis=1, keepdims=True))
    shard, in_full = vector_search.Shard(np.arange(4000), values), 0
    for own in range(0, 4000, 100):
        scores = values @ values[own]
        want = [i for i in np.lexsort((np.arange(4000), -scores)) if i != own][:5]
        for floor in (-np.inf, scores[want[-1]]):
            ids, found, scored = shard.best(values[own], own, 5, floor)
            assert ids.tolist() == want and found.tolist() == scores[want].tolist()
            in_full += scored
    assert in_full < 0.05 * 80 * 4000


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.search_vectors(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert vector_search.search_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0
