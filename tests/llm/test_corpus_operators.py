"""The corpus operators on small made-up tables, with odd rows, against plain computations."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlake.llm import attention, boilerplate, conversations, decontamination, language, merkle, mixing, near_duplicates, pages, scoring, sharding
from support import data_dir

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, language string, band long, k1 long, part int, shard string"
LONG = " ".join(f"word{i % 977} w{i}" for i in range(30_000))
WORDS = [f"w{i}" for i in range(60)]
# All texts are invented.
TEXTS = {
    1: "the cat sat on the mat\nshared line here",
    2: "the cat sat on the mat\nshared line here",
    3: None,
    4: "",
    5: "  \n\t ",
    6: LONG,
    7: " ".join(WORDS),
    8: " ".join([*WORDS[:-1], "changed"]),
    9: "é ü 中文 \U0001f600\nshared line here",
    10: "12345 !!!",
    11: "one two",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i == 4 else f"s{i}", None, "x", "y", 1, 2, 3, "z") for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)  # the first row is repeated


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_shards_are_contiguous_and_gapless(docs, empty):
    rows = sorted(sharding.shard_by_bytes(docs, 4).collect(), key=lambda r: (r["shard"], r["slot"]))
    assert [r["doc_id"] for r in rows] == sorted([1, *TEXTS])
    assert all(r["size"] == len((TEXTS[r["doc_id"]] or "").encode()) + 1 for r in rows)
    for shard, n in Counter(r["shard"] for r in rows).items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert sharding.shard_by_bytes(empty, 4).count() == 0
    assert sharding.with_shard(docs, 4).count() == len(TEXTS) + 1


def test_near_duplicates_match_all_pairs(docs, empty):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, 4, 80).collect()}
    assert [got[i]["component_id"] for i in TEXTS] == [1, 1, 3, 4, 5, 6, 7, 7, 9, 10, 11]
    assert [i for i in TEXTS if got[i]["n_shingles"] == 0] == [3, 4, 5] and got[11]["n_shingles"] == 1
    assert near_duplicates.near_duplicates(empty, 4, 80).count() == 0


def test_borderline_links_in_a_large_group_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CENTRAL", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK", 64)
    random = np.random.default_rng(5)
    texts = []
    for i in range(400):
        words = [f"w{k}" for k in range(120)]
        for at in random.choice(120, random.integers(2, 9), replace=False):
            words[at] = f"edit{random.integers(4)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k : k + 4]) for k in range(117)} for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert 10 < len(set(component)) < 390
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(table, 4, 80).collect()}
    assert [got[i] for i in range(len(texts))] == component


def test_shared_lines_stay_once(docs, empty):
    got = {r["doc_id"]: r for r in boilerplate.remove_shared_lines(docs, 3).collect()}
    assert got[1]["text"] == TEXTS[1] and got[2]["text"] == "the cat sat on the mat"
    assert got[9]["n_removed"] == 1 and got[3]["text"] is None and got[6]["text"] == LONG
    assert boilerplate.remove_shared_lines(empty, 3).count() == 0


def test_snapshots_collapse(spark):
    turns = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (3, 0, "user", "a"), (3, 1, "assistant", "b"), (4, 0, "user", None), (4, 0, "user", None), (5, 0, None, "<|im_end|>")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversations.render(table, conversations.maximal_conversations(table)).collect()}
    assert set(got) == {2, 4, 5} and got[2]["copies"] == 2 and got[4]["n_turns"] == 1
    assert got[2]["text"] == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>"
    assert got[5]["text"].count("<|im_end|>") == 1
    assert conversations.maximal_conversations(table.where("false")).count() == 0


@pytest.mark.parametrize("words_per_pass", [10, 200_000])
def test_passages_match_a_plain_search(spark, docs, empty, monkeypatch, words_per_pass):
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", words_per_pass)
    texts = {"a": " ".join(WORDS[5:25]), "b": "ONE two", "c": None, "d": "!!", "e": " ".join(WORDS[:12] + ["other"])}
    items = spark.createDataFrame(list(texts.items()), "item_id string, text string")
    rows = decontamination.find_passages(docs, items, 13).select("doc_id", "found", decontamination.words_found().alias("hit")).collect()
    got = {r["doc_id"]: (r["hit"], r["found"]["items"]) for r in rows}
    assert got[7] == got[8] == (20, ["a"]) and got[11] == (2, ["b"])
    assert all(got[i] == (0, []) for i in TEXTS if i not in (7, 8, 11))
    assert decontamination.find_passages(docs, items.where("false"), 13).where(decontamination.is_contaminated()).count() == 0
    assert decontamination.find_passages(empty, items, 13).count() == 0


def test_fingerprints_tell_equality_and_locate_edits(docs, empty):
    marks = {i: merkle.fingerprint(t or "") for i, t in TEXTS.items()}
    assert marks[1] == marks[2] and len(set(marks.values())) == len({t or "" for t in TEXTS.values()})
    edited = LONG[:150_000] + "EDIT" + LONG[150_004:]
    spans = merkle.edited_spans(marks[6], merkle.fingerprint(edited))
    assert spans and all(a < 150_004 + 4_000 and b > 150_000 - 4_000 for a, b in spans) and any(a <= 150_000 < b for a, b in spans)
    order = sorted([1, *TEXTS])
    rows = {r["doc_id"]: r for r in merkle.compare_with_edits(docs).collect()}
    for one, two in zip(order[1:], [*order[2:], order[0]]):
        text, following = TEXTS[one] or "", TEXTS[two] or ""
        quarter = len(text) // 4
        assert rows[one]["edited_sha256"] == hashlib.sha256((text[: len(text) - quarter] + following[:quarter]).encode()).hexdigest()
    assert merkle.compare_with_edits(empty).count() == 0


def test_edits_late_in_a_long_text_are_located_by_line():
    lines = [f"line {i} " + " ".join(f"w{i * k % 991}" for k in range(1, 40)) + "\n" for i in range(3000)]
    edited = [line.replace("line", "LINE") if i % 100 == 50 else line for i, line in enumerate(lines)]
    old, new = merkle.fingerprint("".join(lines)), merkle.fingerprint("".join(edited))
    assert merkle.likeness(old, new) > 0.98
    starts = np.cumsum([0, *map(len, edited)])
    spans = merkle.edited_spans(old, new)
    assert [int(np.searchsorted(starts, a, "right")) - 1 for a, _ in spans] == list(range(50, 3000, 100))
    assert all(b <= starts[i + 1] for i, (_, b) in zip(range(50, 3000, 100), spans))


def test_language_of_unseen_documents(spark, docs, empty):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    model = language.train(table.where(~language.held_out(4, 2)), 20_000, 50_000)
    unseen = language.identify(table.where(language.held_out(4, 2)), model)
    assert unseen.select(F.avg((F.col("language.code") == F.col("lang")).cast("int"))).first()[0] > 0.97
    got = {r["doc_id"]: r["language"]["code"] for r in language.identify(docs, model).collect()}
    assert {i for i, code in got.items() if code == "und"} == {3, 4, 5, 10}
    nothing = language.identify(docs, language.train(empty, 10, 10))
    assert {r["language"]["code"] for r in nothing.collect()} == {"und"}


def test_mixing_meets_its_targets(spark):
    rows = [(i, 100, [0.9, 0.1] if i % 4 else [0.1, 0.9]) for i in range(400)]
    rates = mixing.mixing_rates(spark.createDataFrame(rows, "doc_id long, n_tokens long, p array<double>"), [0.5, 0.5])
    first = rates.select(F.sum(F.col("rate") * F.col("n_tokens") * F.col("p")[0])).first()[0]
    assert first == pytest.approx(20_000, rel=0.01) and rates.where("rate < 0").count() == 0
    assert mixing.mixing_rates(rates.drop("rate").where("false"), [0.5, 0.5]).count() == 0


@pytest.mark.parametrize("least, most", [(0.0, math.inf), (1.0, 16.0)])
def test_mixing_rates_are_the_best_allowed(spark, least, most):
    """Against many small steps over every document by itself, with made-up probabilities."""
    draw = np.random.default_rng(5)
    p = np.round(draw.dirichlet([0.5, 0.4, 0.1], 60) * mixing.GRID) / mixing.GRID
    p[:, 0] = 1 - p[:, 1:].sum(axis=1)
    n, weights = draw.integers(0, 300, 60), np.array([0.8, 0.2, 0.0])
    adds = n[:, None] * (p - weights if least else p)
    sizes, wanted = np.maximum(n @ p, 1), 0 if least else weights * n.sum()

    def loss(rate: np.ndarray) -> float:
        return float((((rate @ adds) - wanted) ** 2 / sizes).sum())

    best = np.ones(60)
    for _ in range(200_000):
        best = np.clip(best - 0.5 * (adds / np.maximum(n, 1)[:, None]) @ ((best @ adds - wanted) / sizes), least, most)
    table = spark.createDataFrame([(i, int(n[i]), p[i].tolist()) for i in range(60)], "doc_id long, n_tokens long, p array<double>")
    found = {r["doc_id"]: r["rate"] for r in mixing.mixing_rates(table, weights.tolist(), least, most).collect()}
    rate = np.array([found[i] for i in range(60)])
    assert rate.min() >= least and rate.max() <= most
    assert loss(rate) <= loss(best) + 1e-4 * n.sum()


def test_mixed_documents_keep_clean_text_and_meet_the_targets(spark):
    # Made-up texts: 60 % poor, a tenth toxic.
    kinds = ["poor"] * 6 + ["good"] * 3 + ["toxic"]
    rows = [(i, " ".join(f"{kinds[i % 10]}{i * k % 7}" for k in range(1, 21)), "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, p string")
    labels = spark.createDataFrame([(i, int(kinds[i % 10] == "good"), int(kinds[i % 10] == "toxic")) for i in range(300)], "doc_id long, quality int, toxic int")
    mixed = mixing.mixed_documents(docs, labels)
    got = Counter(r["doc_id"] for r in mixed.collect())
    assert mixed.columns == docs.columns and set(got) == {i for i in range(600) if kinds[i % 10] != "toxic"}
    assert sum(n for i, n in got.items() if kinds[i % 10] == "poor") / sum(got.values()) == pytest.approx(0.1, abs=0.005)


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    html = (
        "<html><body><header>Site</header><nav><ul><li>Menu</ul></nav><div class='cookie-notice'>Accept</div><article><h1>Title &amp; more</h1>"
        "<p>First\n  <b>bold</b> text<p>Second<div class='comments'><p>Nice!</div><form><input></form></article><aside>See also</aside><script>x('<p>')</script><footer>End</footer>"
    )
    table = spark.createDataFrame([(1, "http://a.example/x", html), (2, None, None), (3, "not a url", "plain &lt; text")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.extract_text(table).collect()}
    assert got == {1: "Title & more\nFirst bold text\nSecond", 2: "", 3: "plain < text"}
    # Without an article, what a site repeats on all pages is cut.
    site = spark.createDataFrame([(i, "http://b.example/", f"<body><div class=top>Same</div><div class=body>Page {i}</div>") for i in range(20)], "page_id long, url string, html string")
    assert {r["text"] for r in pages.extract_text(site).collect()} == {f"Page {i}" for i in range(20)}


def test_page_text_keeps_headings_and_cuts_whole_adverts():
    """Made-up pages."""
    page = pages.Page("<article><h2 id='related-work'>Related work</h2><h2 id=comments>Comments</h2><div id=sidebar>Other</div><p>Text <span class='ad'>Buy <span>cheap</span> <b>now</b> today</span> end</article>")
    assert page.text() == "Related work\nComments\nText end"


def test_deeply_nested_pages_take_little_memory():
    tracemalloc.start()
    page = pages.Page("<div>" * 200_000 + "deep")
    assert page.text() == "deep" and len(page.nodes) == 200_000
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_articles_with_classes_stay_on_sites_full_of_copies(spark):
    html = "<body><div class=top>Same</div><div class=page><article class=post><div class=body>Page {}</div></article></div>"
    site = spark.createDataFrame([(i, "http://c.example/", html.format(max(i, 80))) for i in range(100)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in pages.extract_text(site).collect()} == {i: f"Page {max(i, 80)}" for i in range(100)}


def test_baseline_scores_match_word_counts(docs, empty):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = {r["doc_id"]: r for r in scoring.score_documents(docs, F.col("doc_id") != 7, tokenizer).collect()}
    split = {i: [w.lower() for w in (t or "").split()] + [None] for i, t in TEXTS.items()}
    counts = Counter(w for i in [1, *TEXTS] if i != 7 for w in split[i])
    total = sum(counts.values())
    for i, words in split.items():
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i]["base_score"] == pytest.approx(expected) and got[i]["score"] < 0
    assert scoring.score_documents(empty, F.lit(True), tokenizer).count() == 0


def test_probabilities_of_a_small_language_add_up_to_one_at_most(spark):
    """Made-up training texts are empty or a word; all texts of up to four of these words are scored."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    training = ["", "the", "the", "the,"] * 30
    texts = [" ".join(words) for n in range(5) for words in itertools.product(["the", ",", "the,"], repeat=n)]
    rows = spark.createDataFrame(list(enumerate([*training, *texts])), "doc_id long, text string")
    scores = scoring.score_documents(rows, F.col("doc_id") < len(training), tokenizer).where(F.col("doc_id") >= len(training))
    total = sum(10 ** r["score"] for r in scores.collect())
    assert 0.8 < total <= 1


def test_scores_count_rare_words_like_frequent_ones(docs, monkeypatch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    all_held = {r["doc_id"]: r["score"] for r in scoring.score_documents(docs, F.col("doc_id") != 7, tokenizer).collect()}
    monkeypatch.setattr(scoring, "FREQUENT", 3)
    joined = {r["doc_id"]: r["score"] for r in scoring.score_documents(docs, F.col("doc_id") != 7, tokenizer).collect()}
    assert joined == pytest.approx(all_held, rel=1e-6)


def test_attention_learns_from_all_training_text(docs, monkeypatch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    learned = []
    refine, unpacked = scoring._learn, scoring._unpacked
    monkeypatch.setattr(scoring, "train", lambda windows, classes, ids: attention.train(windows, classes, ids, steps=5))
    monkeypatch.setattr(scoring, "_learn", lambda windows, start, classes: learned.append((windows, start, refine(windows, start, classes))) or learned[0][2])
    scoring.score_documents(docs, F.lit(True), tokenizer)
    windows, start, model = learned[0]
    ids = np.concatenate(list(unpacked(windows.toArrow().to_batches())))
    # The long text alone has far more than 20 windows.
    assert len(ids) == windows.agg(F.sum("n")).first()[0] > 60_000 / attention.WINDOW
    assert any((model.weights[name] != w).any() for name, w in start.weights.items())


def test_learning_and_scoring_read_subwords_that_were_split_once(docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    read, score = [], scoring._score
    monkeypatch.setattr(scoring, "train", lambda windows, classes, ids: attention.train(windows, classes, ids, steps=5))
    monkeypatch.setattr(scoring, "_score", lambda rows, model: read.append(rows) or score(rows, model))
    scoring.score_documents(docs, F.lit(True), path)
    tokenizer = Tokenizer.from_file(path)
    for row in read[0].select("text", "ids", "lengths").collect():
        words = [tokenizer.encode(w, add_special_tokens=False).ids for w in row["text"].split()]
        assert np.frombuffer(row["ids"], np.uint16).tolist() == [i for ids in words for i in ids]
        assert np.frombuffer(row["lengths"], np.int32).tolist() == [len(ids) for ids in words]


def test_gradients_tell_how_the_loss_changes():
    rng = np.random.default_rng(2)
    model = attention.train(rng.integers(0, 50, (100, attention.WINDOW + 1)), rng.integers(0, attention.CLASSES, 50), 50, steps=20)
    x, y = rng.integers(0, 50, (7, attention.WINDOW)), rng.integers(0, attention.CLASSES, (7, attention.WINDOW))

    def loss(name, change):
        weights = {n: w.astype(float) + (change if n == name else 0) for n, w in model.weights.items()}
        return -np.log(np.take_along_axis(attention.Attention(weights).forward(x)[-1], y[..., None], 2)).mean()

    for name, gradient in model.gradients(x, y).items():
        step = 1e-4 * gradient.astype(float) / np.linalg.norm(gradient)
        assert (loss(name, step) - loss(name, -step)) / 2e-4 == pytest.approx(np.linalg.norm(gradient), rel=1e-3)


def test_window_scores_match_the_whole_forward_pass():
    rng = np.random.default_rng(1)
    classes = rng.integers(0, attention.CLASSES, 50)
    model = attention.train(rng.integers(0, 50, (100, attention.WINDOW + 1)), classes, 50, steps=20)
    x, y = rng.integers(0, 50, (7, attention.WINDOW)), rng.integers(0, attention.CLASSES, (7, attention.WINDOW))
    expected = np.log(np.take_along_axis(model.forward(x)[-1], y[..., None], 2)[..., 0])
    for first in (0, 8):
        np.testing.assert_allclose(model.log_probabilities(x, y[:, first:], first), expected[:, first:], atol=1e-5)
