"""Operators on single texts: exact definitions, round trips and learned scores."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD, prose
from tickflow.llm import quality_model, sentencepieces
from tickflow.llm.language_model import score_texts
from tickflow.llm.line_rules import apply_line_rules
from tickflow.llm.page_text import main_text
from tickflow.llm.sharding import into_shards


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_line_rules_count_like_plain_python(make_docs):
    texts = [*ODD[:6], "a b c a b c a b", "One line here.\nOne line here.\n\n", f"{prose(3)}\nHome | News | Sport | Shop", "LOUD WORDS!! EVERYWHERE!! " * 20]
    rows = {r.doc_id: r for r in apply_line_rules(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        runs = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == want
        assert rows[i].base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    assert rows[8].kept and rows[8].clean_text == prose(3) and not rows[9].kept


def test_abbreviations_in_scripts_without_case_are_no_shouting(make_docs):
    quiet = ["בדיקת DNA היא בדיקה של החומר התורשתי", "تحليل DNA هو فحص للمادة الوراثية", "डीएनए DNA परीक्षण एक जाँच है", "유전자 DNA 검사는 유전 물질을 봅니다"]
    loud = ["BREAKING NEWS FROM THE CITY", "ARTÍCULO 1º DE LA LEY"]
    rows = apply_line_rules(make_docs([*quiet, *loud])).collect()
    assert {r.doc_id: r.clean_text for r in rows} == dict(enumerate([*quiet, "", ""]))


@pytest.mark.parametrize("rows", [0, 1, 2, 17, 100])
def test_shards_are_even_and_reproducible(spark, rows):
    df = spark.range(rows).select((F.col("id") * 7).alias("key"))
    first = {r.key: (r.shard, r.slot) for r in into_shards(df, "key", 4, []).collect()}
    assert first == {r.key: (r.shard, r.slot) for r in into_shards(df.repartition(5), "key", 4, []).collect()}
    assert sorted(first.values()) == sorted((i % 4, i // 4) for i in range(rows))


def test_scores_have_exact_base_counts(make_docs):
    texts = [*ODD[:6], prose(5), prose(6)]
    rows = {r.doc_id: r for r in score_texts(make_docs(texts), "doc_id", "text", F.col("doc_id") != 6).collect()}
    read = [[*words((t or "").lower()), None] for t in texts]
    seen = Counter(w for i, t in enumerate(read) if i != 6 for w in t)
    total = sum(seen.values())
    for i, text in enumerate(read):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(text), sum(seen[w] > 0 for w in text), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in text))
        assert rows[i].score < 0


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_walk_with_failure_arcs(make_docs, order):
    texts = [*ODD[:6], prose(5, 900), prose(6, 700), prose(5, 900)[:2000] + " never seen", "ti ti ti ti " * 200]
    rows = {r.doc_id: r.score for r in score_texts(make_docs(texts), "doc_id", "text", F.col("doc_id") % 4 != 0, order).collect()}
    read = [["", *words((t or "").lower()), ""] for t in texts]  # an end before and after every text
    learned = Counter(tuple(t[i - k + 1 : i + 1]) for n, t in enumerate(read) if n % 4 for i in range(1, len(t)) for k in range(1, order + 1) if k <= i + 1)
    total = sum(n for run, n in learned.items() if len(run) == 1)
    free = max(0.05 * total, 1.0)

    def chance(state, word):
        """Chance of reading the word, and the state after it."""
        n = learned[(*state, word)]
        if not state:
            return (n or free) / (total + free), (word,) if n and order > 1 else ()
        shorter, after = chance(state[1:], word)
        if not n:
            return 10 * shorter / (learned[state] + 10), after
        return (n + 10 * shorter) / (learned[state] + 10), (*state, word) if len(state) + 1 < order else after

    for i, text in enumerate(read):
        state, want = ("",) if order > 1 else (), 0.0
        for word in text[1:]:
            weight, state = chance(state, word)
            want += math.log10(weight)
        assert rows[i] == pytest.approx(want), i


def test_pieces_equal_the_library_in_any_chunks():
    sentencepiece = pytest.importorskip("sentencepiece")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    pieces, library = sentencepieces.Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(3)
    for text in ["a  b\n c", "   ", "été 日本 😀", "x" * 70, prose(1), prose(2).replace(" ", ""), "tail "]:
        opened, want = sentencepieces._opened(text), library.encode(text)
        assert pieces.encode(opened) == want and pieces.decode(want) == text
        size = draw.choice([1, 3, 11])
        windows = []
        for left in range(0, len(opened), size):
            right, before = min(left + size, len(opened)), min(left, pieces.longest)
            windows.append((opened[left - before : right + pieces.longest], before, before + right - left))
        cuts = sentencepieces.cut_states([pieces.matrix(*w) for w in windows])
        assert [i for w, a, b in zip(windows, cuts, cuts[1:]) for i in pieces.chunk(*w, a, b)] == want


def test_words_beside_signs_are_encoded_once():
    sentencepiece = pytest.importorskip("sentencepiece")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    pieces, library = sentencepieces.Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [f"{word}{sign}{after}" for word in ("harbour", "été", "дом") for sign in (".", ",\n", '")', "7", " (", "日") for after in ("", "lamp")]
    assert pieces.encode_all([sentencepieces._opened(t) for t in texts]) == [library.encode(t) for t in texts]
    assert len(pieces._words) <= 4 + 8  # words, and what stands beside them


def test_long_and_odd_texts_round_trip(spark, make_docs):
    model = sentencepieces.read_model(spark)
    docs = sentencepieces.with_pieces(make_docs(ODD), model).withColumn("back", sentencepieces.decoded("piece_ids", model, spark))
    assert {r.doc_id: r.back for r in docs.collect()} == {i: t or "" for i, t in enumerate(ODD)}


def test_quality_model_tells_noise_from_prose():
    noisy = lambda s: prose(s).replace(" ", "### ")
    texts, labels = [f(s) for s in range(80) for f in (prose, noisy)], np.array([1, 0] * 80)
    model = quality_model.train(pa.array(texts), labels)
    scores = model.scores(pa.array([prose(900), noisy(901), None, ""]))
    assert scores[0] > 0.5 > scores[1] and ((scores >= 0) & (scores <= 1)).all()


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><ul class="menu"><li><a>Home</a></li></ul>
      <article><h1>A title</h1><script>var a = "<p>no</p>";</script><p>One &amp; two.<p>End.<div class="ad">Buy</div></article>
      <div class="comments"><p>First!</p></div><footer>(c)</footer></body></html>"""
    assert main_text(page) == "A title\nOne & two.\nEnd."
    assert main_text(None) == main_text("") == main_text("<nav>only</nav>") == ""


def test_main_text_goes_on_after_an_advert():
    advert = '<div class="ad"><p>Buy</p><p>this</p><p>now</p></div><form><p>Your</p><p>name</p></form>'
    before, after = [prose(s) for s in (1, 2)], [prose(s) for s in (3, 4, 5)]
    tags = lambda texts: "".join(f"<p>{t}</p>" for t in texts)
    assert main_text(f"<div>{tags(before)}{advert}{tags(after)}</div>") == "\n".join(before + after)


@pytest.mark.parametrize("box", ["aside", "section", 'div class="related"'])
def test_main_text_is_not_taken_from_teasers(box):
    body = [prose(s) for s in range(1, 6)]
    cards = "".join(f"<article><h3>Teaser {i}</h3><p>Short words.</p></article>" for i in range(4))
    boxed = f"<{box}>{cards}</{box.split()[0]}>"
    page = "<div>" + "".join(f"<p>{t}</p>" for t in body) + "</div>"
    assert main_text(page + boxed) == main_text(boxed + page) == "\n".join(body)


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content has-sidebar">{}</div><div class="sidebar"><p>Aside</p></div>',
        '<div class="with-header no-sidebar">{}</div>',
        '<form action="/"><input name="state">{}</form>',
        '<svg/><svg class="icon" />{}<svg><text>Sign</text></svg>',
        "<title-bar></title-bar>{}<title>Name</title>",
        "{}<form><p>Your name</p></form>",
    ],
)
def test_main_text_is_found_in_any_frame(page):
    body = [prose(s) for s in (1, 2, 3)]
    assert main_text(page.format("".join(f"<p>{t}</p>" for t in body))) == "\n".join(body)


def test_main_text_begins_where_text_length_surges():
    links = "".join(f"<p><a href='/{i}'>Topic {i}</a></p>" for i in range(5))
    body = ["A title", "By me", "Today", "News", prose(1), "Yes.", "No.", "Why?", "So.", prose(2)]
    page = "<p>Site</p>" + links + "".join(f"<p>{t}</p>" for t in body) + links + "<p>Imprint</p>"
    assert main_text(page) == "\n".join(body)
    assert main_text(f"<aside><p>Menu</p><article><p>{prose(1)}</p></article>") == prose(1)


def test_encoding_remembers_no_more_than_its_bound(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = sentencepieces.Pieces(file.read())
    monkeypatch.setattr(sentencepieces, "REMEMBERED_LETTERS", 2000)
    monkeypatch.setattr(sentencepieces, "REMEMBERED_PAIRS", 100)
    texts = [sentencepieces._opened(prose(s, 40)) for s in range(60)]
    alone = [sentencepieces.Pieces.encode_all(pieces, [t])[0] for t in texts]
    assert sum(map(len, pieces._words)) <= 2000 and len(pieces._apart) <= 400
    assert pieces.encode_all(texts) == alone


def test_encoding_leaves_no_words_in_memory(spark, make_docs):
    model = sentencepieces.read_model(spark)
    assert all(r.piece_ids for r in sentencepieces.with_pieces(make_docs([prose(i) for i in range(40)]), model).collect())

    def remembered(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"letters": [sentencepieces._pieces(model)._letters] * batch.num_rows})

    # The tasks below run in the Python processes that encoded the texts.
    assert {r.letters for r in spark.range(0, 16, 1, 16).mapInArrow(remembered, "letters long").collect()} == {0}
