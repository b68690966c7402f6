"""Byte-level BPE encoding and decoding, using speculation and verification.

Applying merges one by one is slow, but verifying an encoding is fast: a token sequence is the BPE encoding of
its bytes if and only if every adjacent pair is the encoding of its own bytes (Berglund and van der Merwe, 2023).

1. ``splitting`` pre-tokenizes a batch of texts into words, which are then deduplicated.
2. ``matching`` proposes tokens for each word by greedy longest match.
3. ``merges`` verifies all adjacent pairs at once, and falls back to exact BPE only for words that fail.

Encoding and decoding each take one scan and no shuffle. The vocabulary, bounded by its file's size, is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from roomsweep.llm.arrays import to_list_array
from roomsweep.llm.bpe.codec import ByteLevelCodec
from roomsweep.llm.words import slice_by_size
from roomsweep.session import broadcast_value

__all__ = ["ByteLevelCodec", "decode_ids", "encode_texts"]

# Results are streamed out of the worker slice by slice, so a full batch of ids is never held in memory.
_SLICE_BYTES, _SLICE_IDS = 2 << 20, 1 << 17


def encode_texts(
    docs: DataFrame, codec: ByteLevelCodec, output: str = "ids"
) -> DataFrame:
    """Add an array column with the token ids of ``text``, matching ``tokenizers`` without adding special tokens.

    No truncation or padding is applied. Null or empty text gives an empty array, and invalid UTF-8 is treated as
    U+FFFD. Equal-rank merges apply left to right. Rows are encoded independently, including duplicates, and empty
    input gives empty output. Long texts are split on whitespace into sections of a few megabytes, which does not
    affect the tokens. Apart from the text and its ids, only one section is in memory at a time, using up to about
    100 bytes per input byte.
    """
    codec_bc = broadcast_value(docs.sparkSession, codec)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in slice_by_size(pc.binary_length(texts), _SLICE_BYTES):
                yield pa.StructArray.from_arrays(
                    [to_list_array(*codec_bc.value.encode(texts[span]))], ["ids"]
                )

    # Wrap the result in a struct: Catalyst would inline a bare UDF into any downstream UDF and encode twice.
    return docs.withColumn(
        output, arrow_udf(encode, "ids array<int>")(make_valid_utf8("text"))["ids"]
    )


def decode_ids(
    df: DataFrame, codec: ByteLevelCodec, ids_col: str = "ids", output: str = "text"
) -> DataFrame:
    """Add a column with the text decoded from ``ids_col``, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decoder_bc = broadcast_value(df.sparkSession, codec.spelling)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                decoder_bc.value.texts(batch[span])
                for span in slice_by_size(batch.value_lengths(), _SLICE_IDS)
            )

    return df.withColumn(output, arrow_udf(decode, "string")(ids_col))
