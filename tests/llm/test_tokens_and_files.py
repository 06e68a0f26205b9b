"""Encodings, archives, vectors and scores: exact round trips and brute force."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlens.llm import pieces, pseudo_likelihood, token_files, vectors, web_archive
from marketlens.llm.word_cache import WordCache
from marketlens.llm.words import text_slices, word_slices

# invented texts
TEXTS = [
    "The quick brown fox.\nIt's  12 o'clock", "", None, " lead and tail ", "é à\nÉ 日本語 \U0001f600", "x" * 3000,
    "a\tb\r\n c", "word " * 2000, "The quick brown fox.\nIt's  12 o'clock",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i != 4 else None, text, "p") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, path string").repartition(2)


def test_pieces_round_trip(documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.encode_documents(documents, model).collect()
    assert len(found) == len(TEXTS) and all(row.round_trip for row in found)
    assert all((len(row.piece_ids) == 0) == (not row.text) for row in found)


def test_stored_pieces_become_texts(spark, documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_documents(documents, model).withColumnRenamed("text", "before")
    found = pieces.decode_documents(encoded, model).collect()
    assert len(found) == len(TEXTS) and all(row.text == (row.before or "") for row in found)
    # made-up lists: missing, empty, and with ids that don't exist
    (whole,) = [row.piece_ids for row in found if row.before == "a\tb\r\n c"]
    odd = spark.createDataFrame([(1, None, "x"), (2, [], "x"), (3, [-5, *whole, None, 10**6], "x")],
                                "n int, piece_ids array<int>, text string")
    assert {row.n: row.text for row in pieces.decode_documents(odd, model).collect()} == {1: None, 2: "", 3: "a\tb\r\n c"}
    assert pieces.decode_documents(odd.limit(0), model).count() == 0


def test_best_path_equals_exhaustive_search():
    table = [("▁a", -2.0), ("▁", -1.5), ("a", -1.0), ("ab", -1.2), ("b", -2.5), ("ba", -1.1), ("aba", -4.0)]
    byte_ids = list(range(len(table), len(table) + 256))
    model = pieces.build_model(table + [("", -np.inf)] * 256, byte_ids)
    scores = dict(table)

    def best(text: str) -> float:
        if not text:
            return 0.0
        own = [scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores]
        return max([*own, model.fallback_score + best(text[1:])] if text[0] not in scores else own)

    for text in ("abab", "baba", "a", "bbaab", "abc", "éa"):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = pieces.encode_slice(model, data, np.array([0, len(data)]), pieces.WordCache())
        fallen = sum(i >= len(table) for i in ids) / (2 if "é" in text else 1)
        score = sum(table[i][1] for i in ids if i < len(table)) + fallen * model.fallback_score
        assert score == pytest.approx(best("▁" + text))
        assert pieces.decode_slice(model, ids, np.array([0, len(ids)])) == [text.encode()]


def test_packing_round_trip():
    rng = np.random.default_rng(2)
    for ids in ([], [5], [2**32 - 1, 0, 7], rng.integers(0, 2, 5000), rng.integers(0, 50_000, 3000), 2 ** rng.integers(0, 32, 4000)):
        ids = np.array(ids, np.uint32)
        words, per_block = token_files.pack(ids)
        sizes = np.minimum(token_files.BLOCK_IDS, len(ids) - np.arange(len(per_block)) * token_files.BLOCK_IDS)
        assert (token_files.unpack(words, per_block, sizes) == ids).all()


def test_words_encode_like_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # made-up snippets around which a byte-level tokenizer may or may not split
    snippets = ["a", "B", "7", " ", "  ", "\n", "\t", "\r", "'", "'t", ",", "_", "é", "×", "÷", "²", "\u0301", "\xa0",
                "\u3000", "\x85", "\x00", "\x7f", "ж", "漢", "\U0001f600", "<|endoftext|>"]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(snippets, rng.integers(0, 25))) for _ in range(5000)]
    # few places, so that words push each other out
    encoder, cache = token_files.WordEncoder(tokenizer), WordCache(slots=256, pool_limit=5000)
    for row, data, offsets in text_slices(pa.array(texts), 20_000):
        ids, bounds = token_files.tokenize_slice(encoder, data, offsets, cache)
        for k, text in enumerate(texts[row:row + len(offsets) - 1]):
            assert ids[bounds[k]:bounds[k + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files(documents, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(documents, f"{scratch_dir}/tokens", path)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in found] == [None, 0, 1, 2, 3, 5, 6, 7, 8]
    tokenizer, start = Tokenizer.from_file(path), 0
    for row in found:
        text = TEXTS[4 if row.doc_id is None else row.doc_id] or ""
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected and row.start == start
        start += len(expected)


def test_special_token_written_out_in_a_text(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # invented text
    text = "one page <|endoftext|>another page<|endoftext|>\n"
    files = token_files.write_token_files(spark.createDataFrame([(1, text)], "doc_id long, text string"), f"{scratch_dir}/tokens", path)
    found = np.frombuffer(token_files.read_token_files(files).first().ids, "<u4").tolist()
    assert found == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, token_files.END_ID]
    assert found.count(50256) == 2


def test_archives(spark, scratch_dir):
    # invented pages
    html = ["<p>one</p>", "<p>two é</p>", "<p>one</p>", None, "", "<p>three</p>"]
    urls = ["http://www.a.example/x?q=1#top", "https://b.example:8443/", "http://www.a.example/x?q=1", None, "no url", "http://a.example"]
    pages = spark.createDataFrame([(i, u, h, 1) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string, length int")
    index = web_archive.write_index(web_archive.write_archives(pages, f"{scratch_dir}/warc"), f"{scratch_dir}/index")
    found = {row.page_id: row for row in web_archive.read_captures(pages, index).collect()}
    assert len(found) == len(html)
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].refers_to == {0: 2, 3: 4}.get(i)
        assert found[i].payload == (None if i in (0, 3) else payload)
    missing = spark.createDataFrame([("http://a.example", 77)], "url string, page_id long")
    assert web_archive.read_captures(missing, index).count() == 0
    assert web_archive.url_key("https://www.A.example:443/b?c#d") == "example,a,www)/b?c"


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    data = [(centres[i % 12] + rng.normal(0, 0.12, 8)).astype(np.float32).tolist() for i in range(150)]
    data += [data[0], data[0], None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [1.0, None], [1.0, 2.0]]
    rows = [(i, vector, 1) for i, vector in enumerate(data)] + [(None, data[1], 1)]
    found = {row.vec_id: row for row in vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int")).collect()}
    usable = np.array(data[:152], np.float64)
    norm = np.linalg.norm(usable, axis=1)
    linked = usable @ usable.T / np.outer(norm, norm) >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(152)
    for _ in range(152):
        label = np.minimum(label, np.where(linked, label, 999).min(axis=1))
    for i in range(152):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum(), label[i], label[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(152, 158))
    assert found[None].kept and found[None].n_links == 0 and linked.sum() > 200


def test_vectors_of_two_dimensions(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.99, 0.01]), (3, [0.0, 1.0]), (4, [-1.0, 0.0]), (5, [0.1])]
    found = vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {row.vec_id: row.component_id for row in found} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}


def test_fluent_text_scores_higher(spark):
    rng = np.random.default_rng(1)
    cycle = [f"w{i}" for i in range(40)]
    fluent = [" ".join(cycle[(s + k) % 40] for k in range(400)) for s in range(60)]
    rows = [(i, text) for i, text in enumerate(fluent)] * 40
    weights = pseudo_likelihood.train_network(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    salad = " ".join(rng.permutation(fluent[0].split()))
    probe = spark.createDataFrame([(0, fluent[7]), (1, salad), (2, None), (3, " ")], "doc_id long, text string")
    found = {row.doc_id: row for row in pseudo_likelihood.score_documents(probe, weights).collect()}
    assert found[0].mean_log_probability > found[1].mean_log_probability + 0.1
    assert found[2].n_words == 0 and found[3].log_likelihood == 0 and found[3].mean_log_probability is None


def test_training_step_equals_plain_computation():
    rng = np.random.default_rng(3)
    network = pseudo_likelihood.WindowNetwork()
    network.start_from(rng.integers(0, 50, pseudo_likelihood.WORD_IDS).astype(float))
    # few ids, so that most are used several times in the batch
    context, target = rng.integers(0, 9, (4, 40)) * 512, rng.integers(0, 5, 40) * 700
    names = list(pseudo_likelihood.SHAPES)
    before = {name: getattr(network, name).astype(float) for name in names}
    slopes = {name: np.zeros_like(before[name]) for name in names}
    for around, word in zip(context.T, target):
        group, member = divmod(word, 64)
        hidden = np.tanh((before["embedding"][around] * before["position"]).sum(axis=0))
        scores = np.exp(hidden @ before["output"] + np.r_[before["group_bias"], before["member_bias"][group]])
        errors = np.r_[scores[:64] / scores[:64].sum(), scores[64:] / scores[64:].sum()]
        errors[[group, 64 + member]] -= 1
        back = before["output"] @ errors * (1 - hidden**2)
        slopes["output"] += np.outer(hidden, errors) / 40
        slopes["group_bias"] += errors[:64] / 40
        slopes["member_bias"][group] += errors[64:] / 40
        slopes["position"] += back * before["embedding"][around] / 40
        for word_id, scale in zip(around, before["position"]):
            slopes["embedding"][word_id] += back * scale / ((context == word_id).sum() + 16)
    network.train(context, target, 0.5)
    for name in names:
        assert getattr(network, name) - before[name] == pytest.approx(-0.5 * slopes[name], abs=1e-6)
        assert np.abs(slopes[name]).max() > 1e-4


def test_unseen_word_scores_lower_than_common_word_of_equal_id(spark):
    # made-up words
    names = [f"x{i}" for i in range(50_000)]
    words = next(word_slices(pa.array(["often " + " ".join(names)])))
    unseen = names[int(np.flatnonzero(words.hashes[1:] >> np.uint64(52) == words.hashes[0] >> np.uint64(52))[0])]
    rows = [(i, "they often walk home and often sing") for i in range(50)]
    model = pseudo_likelihood.train_network(spark.createDataFrame(rows, "doc_id long, text string"))
    probe = spark.createDataFrame([(0, "they often walk"), (1, f"they {unseen} walk")], "doc_id long, text string")
    found = {row.doc_id: row.log_likelihood for row in pseudo_likelihood.score_documents(probe, model).collect()}
    # 100 uses against the one that is set aside
    assert found[0] - found[1] == pytest.approx(np.log(100), abs=1e-3)
