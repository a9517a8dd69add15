"""Count tokens without materializing them.

Each transition of the tokenizer's transducer stores the number of tokens it emits. Each text chunk is reduced to a map
from entry state to exit state and count, and a prefix scan over the maps gives the running total at the end of each text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cabstand.llm.transducer import run_chunked, transducer_for
from cabstand.llm.vocabulary import VocabularyFile
from cabstand.llm.workers import map_texts


def count_tokens(
    docs: DataFrame,
    vocabulary: VocabularyFile,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add the exact token count of each full text, without a shuffle.

    No special tokens, padding or truncation are applied. Each occurrence of an added token from the vocabulary counts
    as one token. Null and empty texts have a count of 0. Time and memory are linear in text length. Rows are processed
    independently, so duplicates are preserved. Other columns pass through, including nulls, but an existing
    `output_col` is overwritten. Empty input gives empty output.
    """

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        transducer = transducer_for(vocabulary)
        segments = _split_on_added_tokens(transducer.vocabulary.added, texts)
        offsets = segments.offsets.to_numpy()
        regular_token_counts = np.diff(
            run_chunked(transducer, segments.flatten()).token_offsets[offsets]
        )
        return pa.array(regular_token_counts + np.diff(offsets) - 1, pa.int64())

    return docs.withColumn(
        output_col, map_texts(docs.sparkSession, text_col, count_batch_tokens, "long")
    )


def _split_on_added_tokens(
    added_tokens: tuple[str, ...], texts: pa.Array
) -> pa.ListArray:
    """Split each text into segments delimited by added tokens, preferring the longest match at each position."""
    if not added_tokens:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32), texts
        )
    escaped = (
        "".join(f"\\x{{{ord(char):x}}}" for char in token)
        for token in sorted(added_tokens, key=len, reverse=True)
    )
    return pc.split_pattern_regex(texts, "|".join(escaped))
