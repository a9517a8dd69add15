"""Byte-level BPE encoding using the merge transducer, and streaming decoding."""

from functools import lru_cache, partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cabstand.llm.columns import pack_columns, unpack_columns
from cabstand.llm.transducer import run_chunked, transducer_for
from cabstand.llm.vocabulary import VocabularyFile
from cabstand.llm.workers import (
    to_bytes_and_offsets,
    map_texts,
    lengths_to_offsets,
    prepare_workers,
)

DECODE_BLOCK_TOKENS = 4096

# UTF-8 continuation bytes, and the narrower second-byte ranges required by four of the lead bytes.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_SECOND_BYTE_RANGES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that handles tokens ending in the middle of a character.

    The state machine tracks the incomplete character: its bytes, how many are missing, and which are valid next.
    Invalid sequences decode to U+FFFD, exactly as if the whole input were decoded at once.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk of bytes, buffering any incomplete trailing character."""
        data = self._held + data
        num_pending = 0
        num_missing = 0
        valid_range = _CONTINUATION_BYTES
        # The last three bytes determine the decoder state, regardless of earlier input.
        for byte in data[-3:]:
            if num_missing and byte in valid_range:
                num_pending = num_pending + 1
                num_missing = num_missing - 1
                valid_range = _CONTINUATION_BYTES
            elif 0xC2 <= byte <= 0xF4:
                num_pending = 1
                num_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
                valid_range = _SECOND_BYTE_RANGES.get(byte, _CONTINUATION_BYTES)
            else:
                num_missing = 0
        complete_length = len(data) - num_pending if num_missing else len(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer and reset the decoder. An incomplete character decodes to U+FFFD."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")


def encode(
    docs: DataFrame,
    vocabulary: VocabularyFile,
    text: str = "text",
    into: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each full text. Adds no special tokens and requires no shuffle.

    Null and empty texts produce an empty array, and special token strings are encoded as ordinary text. Time and
    memory are linear in text length, even for a single long word. Rows are encoded independently, so duplicates are
    preserved. Other columns pass through, including nulls, but `into` is overwritten. Empty input gives empty output.
    """
    return docs.withColumn(
        into,
        map_texts(
            docs.sparkSession, text, partial(_encode_batch, vocabulary), "array<int>"
        ),
    )


def decode(
    df: DataFrame,
    vocabulary: VocabularyFile,
    ids_col: str = "token_ids",
    into: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from each row's token ids, in blocks of `DECODE_BLOCK_TOKENS`.

    Null and empty arrays decode to an empty string. Null or unknown ids and invalid UTF-8 decode to U+FFFD. Duplicate
    rows are preserved. Other columns pass through, but `into` is overwritten. Empty input gives empty output.
    """
    prepare_workers(df.sparkSession)

    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return _decode_batch(vocabulary, token_ids)

    return df.withColumn(into, arrow_udf(decode_ids, "string")(ids_col))


def encode_verified(docs: DataFrame, vocabulary: VocabularyFile) -> DataFrame:
    """Tokenize like `encode` and add or overwrite `round_trips`, which is true if decoding restores the text.

    Both steps run in one Python worker, avoiding extra transfers of the ids and the decoded text.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        token_ids = _encode_batch(vocabulary, texts)
        round_trips = pc.equal(_decode_batch(vocabulary, token_ids), texts)
        return pa.StructArray.from_arrays(
            [token_ids, round_trips], ["token_ids", "round_trips"]
        )

    tokens = map_texts(
        docs.sparkSession,
        "text",
        encode_and_verify,
        "struct<token_ids:array<int>,round_trips:boolean>",
    )
    return unpack_columns(
        pack_columns(docs, tokens=tokens).select("row", "tokens.*"),
        "token_ids",
        "round_trips",
    )


def round_trip(
    spark: SparkSession, vocabulary: VocabularyFile, text: str = "text"
) -> Column:
    """Return a struct of `token_ids` and `decoded` text, equivalent to `encode` followed by `decode`.

    An Arrow UDF applied directly to this column runs in the same Python worker. Separate steps need a worker each, and
    because workers are reused for different steps across tasks, every worker ends up caching a transducer.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = _encode_batch(vocabulary, texts)
        return pa.StructArray.from_arrays(
            [token_ids, _decode_batch(vocabulary, token_ids)], ["token_ids", "decoded"]
        )

    return map_texts(
        spark, text, encode_and_decode, "struct<token_ids:array<int>,decoded:string>"
    )


def _encode_batch(vocabulary: VocabularyFile, texts: pa.Array) -> pa.Array:
    transducer = transducer_for(vocabulary)
    result = run_chunked(transducer, texts)
    return pa.ListArray.from_arrays(
        pa.array(result.token_offsets, pa.int32()),
        transducer.tokens(result.transitions),
    )


def _decode_batch(vocabulary: VocabularyFile, token_ids: pa.Array) -> pa.Array:
    vocab_ids, vocab_bytes = _build_decode_table(vocabulary)
    tokens = vocab_bytes.take(pc.index_in(token_ids.flatten(), vocab_ids)).fill_null(
        "\ufffd".encode()
    )
    data, byte_offsets = to_bytes_and_offsets(tokens)
    decoder, decoded = Utf8StreamDecoder(), []
    for token_start, token_end in pairwise(
        lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
    ):
        block_offsets = [
            *byte_offsets[token_start:token_end:DECODE_BLOCK_TOKENS],
            byte_offsets[token_end],
        ]
        chunks = [
            decoder.feed(data[start:end].tobytes())
            for start, end in pairwise(block_offsets)
        ]
        decoded.append("".join(chunks) + decoder.finish())
    return pa.array(decoded, pa.string())


@lru_cache(maxsize=1)
def _build_decode_table(vocabulary: VocabularyFile) -> tuple[pa.Array, pa.Array]:
    token_to_id = vocabulary.parse().ids
    return pa.array(token_to_id.values(), pa.int32()), pa.array(
        token_to_id.keys(), pa.large_binary()
    )
