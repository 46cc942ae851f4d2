import base64
import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import tiktoken

from ordergate.llm import plans
from ordergate.llm.bpe import SPLIT_PATTERN, decode, encode
from ordergate.llm.merge_replay import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_doc_id, table


@pytest.fixture(scope="module")
def ranks():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / plans.RANK_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary.from_ranks(ranks)


def test_document_encoding_matches_tiktoken(spark, shop_dir, documents, library):
    actual = collect_by_doc_id(plans.token_round_trip(spark, shop_dir))
    for doc_id, text in documents.select("doc_id", "text").collect():
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        assert tuple(actual[doc_id]) == (doc_id, len(ids), *digests)


def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, library, nothing
):
    rng = random.Random(7)
    alphabet = "aaeeltT s'  \n\r\t\x0b\x1c\x1f\x85\xa0 \u3000\ufeff01٣½.-=é漢ก\u0301🙂"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        fragment * count
        for fragment in ("a", " ", "ha", "=", "\n", "0")
        for count in (*range(40), 5001)
    ]
    texts += ["<|endoftext|>", "".join(map(chr, range(0x800)))]
    rows = [*(row[:2] for row in EDGE_CASE_ROWS), *enumerate(texts, 100)]
    encoded_df = encode(table(spark, rows), vocabulary)
    expected = Counter(
        (doc_id, tuple(library.encode_ordinary(text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(row.ids)) for row in encoded_df.collect())
        == expected
    )
    decoded = Counter(
        (row.doc_id, row.decoded.decode())
        for row in decode(encoded_df, vocabulary).collect()
    )
    assert decoded == Counter((doc_id, text or "") for doc_id, text in rows)
    assert encode(nothing, vocabulary).count() == 0
    assert encode(table(spark, [(1, None)]), vocabulary, round_trip=True).first() == (
        1,
        [],
        b"",
    )


def test_chunking_does_not_split_whitespace_runs(spark, vocabulary, library):
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    templates = ("a {0}b", "a  {0} b", "a{0} b", "{0}  's", "a {0}{0} ", "b  ")
    rows = list(
        enumerate(
            template.format(char) for char in whitespace for template in templates
        )
    )
    actual = collect_by_doc_id(encode(table(spark, rows), vocabulary))
    assert all(
        actual[doc_id].ids == library.encode_ordinary(text) for doc_id, text in rows
    )


def test_custom_split_pattern_can_match_across_spaces(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a ": 256, b"a b": 257}
    encoded_df = encode(
        table(spark, [(1, "a b,a b")]), Vocabulary.from_ranks(ranks), "[^,]+|,"
    )
    assert encoded_df.first().ids == [257, ord(","), 257]


def test_unknown_ids_decode_to_null(spark, vocabulary, ranks):
    rows = list(enumerate([None, [ranks[b"a"]], [None], [-1], [10**6], [10**12]]))
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), vocabulary
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        b"",
        b"a",
        None,
        None,
        None,
        None,
    ]


def test_rejects_invalid_merge_ranks():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="not a merge"):
        Vocabulary.from_ranks(byte_ranks | {b"abc": 256})
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.from_ranks({b"a": 0})
