import random
import unicodedata
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, sort_by_repr, generate_text
from tunemart.llm.token_files import TokenFile, read_tokens, write_tokens
from tunemart.llm.tokenizer import Encoder

# Fragments whose ids could change under per-word encoding: contractions, combining marks that
# compose in only one case, letters that lowercase to two characters, and special token literals.
EDGE_CASE_FRAGMENTS = [*"aJsS'.,<|1 \n\té×İΣ\u0301\u030c\u0338\xa0\u2003\x1c", "'LL"]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return tokenizer_dir / "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoders(word_file):
    return Encoder(word_file.read_text(), by_word=True), Tokenizer.from_file(
        str(word_file)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_per_word_encoding_handles_length_changing_normalisation(encoders):
    encoder, tokenizer = encoders
    characters = [chr(code_point) for code_point in range(0x30000)]
    combining_marks = [c for c in characters if unicodedata.combining(c)]
    composed = [c for c in characters if unicodedata.decomposition(c)]
    pools = (
        combining_marks,
        composed,
        EDGE_CASE_FRAGMENTS,
        "\u1100\u1161\u11a8\u0344\u0f73",
    )
    rng = random.Random(0)
    texts = [
        "".join(rng.choice(rng.choice(pools)) for _ in range(4)) for _ in range(20_000)
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="independently"):
        Encoder((tokenizer_dir / "byte_bpe_50k.json").read_text(), by_word=True)


@pytest.mark.parametrize(
    ("name", "end_id", "options"),
    [
        ("word_bpe_49k.json", 2, {"by_word": True}),
        ("byte_bpe_50k.json", 70_000, {"planes": "bit"}),
    ],
)
def test_token_ids_round_trip_in_order(
    spark, frame, tmp_path, tokenizer_dir, name, end_id, options
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, 40) for _ in range(150)),
    ]
    rows = [
        *enumerate(texts, start=-5),
        (None, "no id"),
        (7, texts[12]),
        (7, "same id"),
    ]
    docs = (
        frame(rng.sample(rows, len(rows)), DOCS_SCHEMA)
        .repartition(3)
        .selectExpr("*", "0 AS key")
    )
    tokenizer_path = str(tokenizer_dir / name)
    size_options = {"chunk_ids": 999, "shard_bytes": 15_000}
    manifest = write_tokens(
        docs, str(tmp_path), tokenizer_path, end_id, **size_options, **options
    )
    assert manifest.count() > 1

    tokenizer = Tokenizer.from_file(tokenizer_path)
    stored = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    assert sort_by_repr(actual) == sort_by_repr(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    )
    assert [row.doc_id for row in stored] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]
    assert [row.start + row.n_tokens for row in stored] == [
        *accumulate(len(ids) for _, ids in actual)
    ]

    all_ids = [token for _, ids in actual for token in ids]
    largest_shard = max(manifest.collect(), key=lambda entry: entry.tokens)
    with pa.OSFile(str(tmp_path / largest_shard.file)) as shard_file:
        assert (
            TokenFile(shard_file).ids(990, 2_100).tolist()
            == all_ids[largest_shard.start :][990:2_100]
        )


def test_detects_corruption_and_refuses_to_overwrite_committed_output(
    spark, frame, tmp_path, word_file
):
    docs = frame([(1, generate_text(random.Random(0), 500))], DOCS_SCHEMA)
    write_tokens(docs, str(tmp_path), str(word_file), 2)
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path), str(word_file), 2)
    [shard_path] = tmp_path.glob("tokens-*")
    content = bytearray(shard_path.read_bytes())
    content[500] ^= 1
    shard_path.write_bytes(content)
    with pytest.raises(PythonException, match="ZstdError"):
        read_tokens(spark, str(tmp_path)).collect()


def test_empty_input_returns_empty_manifest(spark, frame, tmp_path, word_file):
    assert (
        write_tokens(frame([], DOCS_SCHEMA), str(tmp_path), str(word_file), 2).collect()
        == []
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
