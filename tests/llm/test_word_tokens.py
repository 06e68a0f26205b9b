"""Word tokens: the same ids and texts as the tokenizer itself."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from marketlens.llm import word_tokens

# made-up snippets at which words may or may not be cut
SNIPPETS = ["a", "The", "than", "thin", " ", "  ", "\n", "\t", "'", "'s", "'t", "'re", "'LL", "'d", "''s", ",", ".", "1",
            "23", "é", "É", "é", "İ", "Σ", "ΣΑΣ", "漢字", "　", "\x85", "\x1c", "\xa0", "²", "½", "\U0001f600",
            "<|endoftext|>", "ǅ", "ß", "_", "ſ"]
WORDS = ["the", "then", "a", "an", "than", "of", "thing", "ring", "é", ",", ".", "1"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizers(path):
    with open(path, encoding="utf-8") as source:
        definition = source.read()
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(5)
    texts = ["".join(rng.choice(SNIPPETS) for _ in range(rng.randrange(14))) for _ in range(3000)] + ["x" * 5000, None]
    for words in (WORDS, []):
        lexicon = word_tokens.compile_lexicon(words, word_tokens.WordMerger(definition))
        ids, bounds = word_tokens.TextEncoder(definition, lexicon).encode(texts)
        for n, text in enumerate(texts):
            expected = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids[bounds[n]:bounds[n + 1]].tolist() == expected, text


def test_states_are_shared(path):
    with open(path, encoding="utf-8") as source:
        merger = word_tokens.WordMerger(source.read())
    # one ending for all: start, after the first letter, and one state per letter of it
    lexicon = word_tokens.compile_lexicon(["bring", "cring", "dring"], merger)
    assert lexicon.moves.shape[0] == 1 + 6


def test_whole_table(spark, path):
    tokenizer = Tokenizer.from_file(path)
    # invented rows: repeated, NULL and empty texts, a NULL id, and a column named like a result
    rows = [(1, "It's  The Thing.", 0), (1, "It's  The Thing.", 0), (2, None, 1), (None, "", 2), (3, "né <|endoftext|>", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids int").repartition(3)
    found = word_tokens.decode_texts(word_tokens.encode_texts(documents, path), path).collect()
    assert len(found) == len(rows)
    texts = {doc_id: text or "" for doc_id, text, _ in rows}
    for row in found:
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert word_tokens.encode_texts(documents.limit(0), path).count() == 0
