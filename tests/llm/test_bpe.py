import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimlens.llm import queries
from claimlens.llm.bpe import Codec, Vocabulary
from claimlens.llm.bpe.transducer import Transducer, compile_lexicon
from claimlens.llm.frames import read
from tests.compare import sorted_values, values
from tests.llm.samples import documents, prose, with_clashing_columns


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def transducer_of(tmp_path_factory):
    def build_transducer(lexicon):
        path = tmp_path_factory.mktemp("lexicon") / "words"
        path.write_bytes(compile_lexicon(lexicon))
        return Transducer(str(path))

    return build_transducer


def generate_edge_case_texts():
    rng = random.Random(1)
    pieces = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "</w>",
        "'s",
        "'LL",
        "'",
        "It",
        "aaaa",
        "12",
    ]
    pieces += [
        " ",
        "\n",
        "\xa0",
        "\x85",
        "\x1c",
        "\x00",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{EM SPACE}",
        "\U0001f600",
    ]
    pieces += [
        "\N{GREEK CAPITAL LETTER SIGMA}",
        "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
        "\N{KELVIN SIGN}",
        "...",
    ]
    code_points = [
        *range(0x600),
        *rng.sample([*range(0x600, 0xD800), *range(0xE000, 0x20000)], 3000),
    ]
    return [
        *(None, "", " \t ", "same", "same", "ab" * 100_000, "a" * 49, prose(1, 50_000)),
        *("".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(1500)),
        *(
            f"a{chr(code_point)}b {chr(code_point)}. 1{chr(code_point)}"
            for code_point in code_points
        ),
    ]


@pytest.mark.parametrize("lexicon_words", [1, 100_000])
def test_codec_matches_reference_tokenizer_with_and_without_lexicon(
    spark, library, lexicon_words
):
    texts = generate_edge_case_texts()
    docs = with_clashing_columns(documents(spark, texts), "word", "uses", "ids")
    codec = Codec(queries.load_default_vocabulary(), docs, lexicon_words)
    assert (
        (codec.lexicon_size > 1000) if lexicon_words > 1 else (codec.lexicon_size == 0)
    )
    encoded = sorted_values(
        docs.withColumn("ids", codec.encode("text")),
        "doc_id",
        "ids",
        codec.decode("ids"),
    )
    for text, (_, ids, decoded) in zip(texts, encoded, strict=True):
        assert ids == library.encode(text or "", add_special_tokens=False).ids, ascii(
            text
        )
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_token_digests_match_reference_on_sample_corpus(spark, library, sample_dir):
    expected = []
    for doc_id, text in sorted_values(
        read(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    digests = queries.token_digests(spark, sample_dir)
    assert sorted_values(digests) == expected
    assert (
        digests._jdf.queryExecution().sparkPlan().toString().count("round_trip(") == 1
    )


def test_codec_handles_empty_corpus_and_invalid_token_ids(spark):
    codec = Codec(queries.load_default_vocabulary(), documents(spark, []))
    ids = spark.createDataFrame(
        [([0, None, -5, 99_999, 1],), (None,), ([],), ([2],)], "ids array<int>"
    ).coalesce(1)
    assert values(ids, codec.decode("ids")) == [('! "',), (None,), ("",), ("#",)]
    assert values(documents(spark, []), codec.encode("text")) == []


WORD_STRATEGY = st.text("ab\xe9", min_size=1, max_size=5)


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 3), min_size=1, max_size=4)),
    st.lists(WORD_STRATEGY),
)
def test_transducer_translates_only_lexicon_words(transducer_of, lexicon, extra_words):
    words = [*lexicon, *extra_words]
    translated = transducer_of(lexicon).translate(
        pa.array(["skipped", *words], pa.string()).slice(1)
    )
    assert translated.to_pylist() == [lexicon.get(word, []) for word in words]


def test_transducer_shares_states_for_common_suffixes(transducer_of):
    suffixes = {"ing": 100, "ed": 101}
    lexicon = {
        stem + suffix: [ord(stem), token_id]
        for stem in "klmnopqrs"
        for suffix, token_id in suffixes.items()
    }
    # Expected states: initial, after any stem, after each of "i", "in" and "e", and after a complete suffix.
    assert transducer_of(lexicon).states == 6


def test_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
