"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from sample text. A text compresses best with a
dictionary that contains its words and syllables, so the language with the smallest compressed size is predicted.
"""

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    floor,
    greatest,
    length,
    lit,
    row_number,
    substr,
)
from pyspark.sql.pandas.types import from_arrow_type

from roadwatch.llm.tables import collect_at_most, stored
from roadwatch.llm.texts import chunk_slices, text_bytes, text_hash, text_or_empty

UNDETERMINED = "und"

# Every task holds all dictionaries in memory, so label columns above this cardinality are rejected.
MAX_LANGUAGES = 500

# Compress long texts in blocks, or matches within the text itself would outweigh matches against the dictionary.
_BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 5
_MIN_MATCH_LENGTH = 4

# Map non-letter ASCII bytes to spaces, since they carry little information about the language.
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)

_PREDICTION_TYPE = pa.struct(
    [
        ("language", pa.string()),
        ("best_language", pa.string()),
        ("score", pa.float64()),
        ("margin", pa.float64()),
        ("rejected", pa.bool_()),
    ]
)


def learn_dictionaries(
    docs: DataFrame,
    language_col: str = "lang",
    texts_per_language: int = 512,
    excerpt_chars: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary for each language, ordered by descending number of distinct texts.

    Each dictionary holds the middle ``excerpt_chars`` characters of up to ``texts_per_language`` distinct texts.
    Texts are sampled by hash, so row order and duplicates don't affect the result. Rows with a null language or
    no letters are ignored.
    """
    examples = docs.select(
        col(language_col).cast("string").alias("language"),
        text_or_empty().alias("text"),
    )
    examples = examples.where(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    examples = examples.withColumn("draw", text_hash())
    text_hashes = stored(examples.select("language", "draw").distinct())
    language_counts = collect_at_most(
        text_hashes.groupBy("language").count(), MAX_LANGUAGES, "languages"
    )

    sample_rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    sampled_hashes = text_hashes.withColumn("place", sample_rank).where(
        col("place") <= texts_per_language
    )
    start = greatest(floor((length("text") - excerpt_chars) / 2), lit(0)) + 1
    excerpts = examples.join(broadcast(sampled_hashes), ["language", "draw"]).select(
        "language", "place", substr("text", start, lit(excerpt_chars)).cast("binary")
    )
    samples: dict[str, list[bytes]] = {
        language: []
        for language, _ in sorted(language_counts, key=lambda row: (-row[1], row[0]))
    }
    for language, _, excerpt in sorted(excerpts.distinct().collect()):
        samples[language].append(_normalize_text(excerpt.decode(errors="replace")))
    return {language: b" ".join(texts) for language, texts in samples.items()}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict each document's language from its text alone, adding these columns:

    - ``best_language``: the language with the smallest compressed size. Ties are broken by dictionary order.
    - ``margin``: the size reduction relative to the runner-up, or 1 if there is only one language.
    - ``score``: confidence from 0 to 1, which increases with the margin and the text length.
    - ``rejected``: whether the margin is below ``min_margin``.
    - ``language``: ``best_language``, or ``und`` if rejected.

    If the text has no letters or there are no dictionaries, both language columns are ``und`` and the score is 0.
    """
    languages = list(dictionaries)
    contents = list(dictionaries.values())

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(content) for content in contents]
        for texts in batches:
            for chunk in chunk_slices(texts):
                sizes_per_text = (
                    _compressed_sizes(text, compressors)
                    for text in texts[chunk].to_pylist()
                )
                yield pa.array(
                    [
                        _predict_language(languages, sizes, min_margin)
                        for sizes in sizes_per_text
                    ],
                    _PREDICTION_TYPE,
                )

    prediction = arrow_udf(predict_batches, from_arrow_type(_PREDICTION_TYPE))(
        text_bytes()
    )
    return docs.withColumns(
        {field.name: prediction[field.name] for field in _PREDICTION_TYPE}
    )


def _normalize_text(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH_LENGTH,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    """Return the text's compressed size with each dictionary, or an empty list if it has no letters."""
    decoded = text.decode(errors="replace")
    if not any(map(str.isalpha, decoded)):
        return []
    normalized = _normalize_text(decoded)
    blocks = [
        normalized[start : start + _BLOCK_BYTES]
        for start in range(0, len(normalized), _BLOCK_BYTES)
    ]
    return [
        sum(len(compressor.compress(block)) for block in blocks)
        for compressor in compressors
    ]


def _predict_language(
    languages: list[str], sizes: list[int], min_margin: float
) -> tuple[str, str, float, float, bool]:
    if not sizes:
        return UNDETERMINED, UNDETERMINED, 0.0, 0.0, True
    min_size, *other_sizes = sorted(sizes)
    best_language = languages[sizes.index(min_size)]
    margin = 1 - min_size / other_sizes[0] if other_sizes else 1.0
    # Random variation in compressed size scales with the square root of the size.
    score = 1 / sum(
        math.exp((min_size - size) / math.sqrt(min_size) * 4) for size in sizes
    )
    rejected = margin < min_margin
    return (
        UNDETERMINED if rejected else best_language,
        best_language,
        score,
        margin,
        rejected,
    )
