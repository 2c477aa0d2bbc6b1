"""Identify a text's language by which language's zstandard dictionary compresses it best."""

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearsift.functions.arithmetic import ColumnOrName
from hearsift.llm.arrays import map_slices
from hearsift.llm.expressions import text_or_empty
from hearsift.operators.ranking import first_per_key, top_n_per_group
from hearsift.sources.filesystem import literal_path
from hearsift.sources.parquet import create_local_df

UNDETERMINED = "und"

# Together with `dictionary_bytes`, bounds the size of the model, which is collected and broadcast.
MAX_LANGUAGES = 500

# Every text is compressed at the quick level, then again at the thorough level if the margin
# between the top two languages is below `_MIN_CONFIDENT_MARGIN`.
_QUICK_LEVEL, _THOROUGH_LEVEL = 5, 19
_MIN_CONFIDENT_MARGIN = 0.06

# Compress in segments, because a dictionary has no effect far into a long text.
_SEGMENT_BYTES = 8 * 1024

# Without compressible padding, zstandard stores short texts uncompressed with any dictionary.
_PADDING = bytes(64)

_BANDS_PER_DOUBLING = 16
_NUM_WORD_BUCKETS = 256

_NON_LETTERS_TO_SPACES = bytes(
    b if b >= 128 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_WORD = r"[\p{L}\p{M}]{1,32}"
_PREDICTION_SCHEMA = (
    "struct<lang: string, best_lang: string, margin: double, score: double>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content dictionary for each language, most frequent language first."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        lang_col: str = "lang",
        text_col: str = "text",
        sample_texts: int = 1000,
        dictionary_bytes: int = 64 * 1024,
    ) -> "LanguageModel":
        """Train on at most `sample_texts` distinct full texts per language, sampled by hash.

        Each dictionary lists the words with the highest document frequency, most frequent last,
        where back-references are cheapest. Rows with a null language or no letters are skipped, and
        duplicate texts count once. If no rows remain, the model is empty.
        """
        texts = (
            labelled_docs.select(
                labelled_docs[lang_col].cast("string"),
                text_or_empty(labelled_docs[text_col]),
            )
            .toDF("lang", "text")
            .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
            .withColumn(
                "band", F.floor(_BANDS_PER_DOUBLING * F.log2(F.col("draw") + 1.0))
            )
        )
        cutoffs = _compute_sampling_cutoffs(texts, sample_texts)
        if not cutoffs:
            return cls({})
        cutoff = F.create_map(*map(F.lit, chain(*cutoffs.items())))[F.col("lang")]
        sample = first_per_key(
            texts.where(F.col("band") <= cutoff), ["lang", "draw"], ["draw"]
        )
        words = _get_top_words(sample, dictionary_bytes // 4)
        contents = {lang: f" {' '.join(words[lang])} ".encode() for lang in cutoffs}
        return cls(
            {lang: content[-dictionary_bytes:] for lang, content in contents.items()}
        )

    def identify(self, text: ColumnOrName, min_margin: float = 0.02) -> Column:
        """Predict the language of `text` as a struct of `lang`, `best_lang`, `margin` and `score`.

        `best_lang` gives the smallest compressed size; ties go to the more frequent language.
        `margin` is the fraction of the runner-up's bytes saved, and `score` grows from 0 to 1
        with the bytes saved. `lang` is `best_lang`, or "und" if the margin is below `min_margin`.
        Both are "und", with zero margin and score, for null text, text with no letters, or an empty
        model. Texts are never truncated. Rows are processed independently: duplicates get identical
        results, empty input gives empty output, and other columns are ignored, regardless of their
        names and values.
        """
        broadcast_dicts = SparkSession.active().sparkContext.broadcast(
            dict(self.dictionaries)
        )
        return map_slices(
            text_or_empty(text),
            lambda: _CompressionClassifier(broadcast_dicts.value, min_margin),
            _PREDICTION_SCHEMA,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table."""
        schema = StructType.fromDDL("place int, lang string, dictionary binary")
        entries = enumerate(self.dictionaries.items())
        rows = [dict(zip(schema.names, (rank, *entry))) for rank, entry in entries]
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        rows = (
            spark.read.parquet(literal_path(path)).orderBy("place").take(MAX_LANGUAGES)
        )
        return cls({row.lang: bytes(row.dictionary) for row in rows})


def _compute_sampling_cutoffs(texts: DataFrame, sample_texts: int) -> dict[str, int]:
    """Return the last hash band that fits in each language's sample, most frequent language first.

    A histogram finds the lowest hashes without ranking all of a language's texts in one task.
    """
    histogram = texts.groupBy("lang", "band").agg(
        F.count_distinct("draw").alias("size")
    )
    languages = (
        histogram.groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("band", "size"))),
            F.sum("size").alias("size"),
        )
        .orderBy(F.desc("size"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    cutoffs = {}
    for lang, bands, _ in languages:
        num_bands = bisect_right(
            list(accumulate(size for _, size in bands)), sample_texts
        )
        cutoffs[lang] = bands[max(num_bands - 1, 0)].band
    return cutoffs


def _get_top_words(sample: DataFrame, max_words: int) -> dict[str, list[str]]:
    """Return up to `max_words` top words per language by document frequency, most frequent last.

    Words are bucketed by hash, and the top words are selected within each bucket.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0))
    counts = (
        sample.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    bucketed = counts.withColumn(
        "share", F.pmod(F.xxhash64("word"), F.lit(_NUM_WORD_BUCKETS))
    )
    order_by = [F.desc("count"), "word"]
    words_per_bucket = max(max_words // _NUM_WORD_BUCKETS, 1)
    top_words = top_n_per_group(
        bucketed, ["lang", "share"], order_by, words_per_bucket, "n"
    ).toArrow()
    sorted_words = top_words.sort_by([("count", "ascending"), ("word", "descending")])
    word_lists = sorted_words.group_by("lang", use_threads=False).aggregate(
        [("word", "list")]
    )
    return dict(
        zip(word_lists["lang"].to_pylist(), word_lists["word_list"].to_pylist())
    )


class _CompressionClassifier:
    """Classifies texts by compressing them with each language's dictionary."""

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._names = np.array([*dictionaries, UNDETERMINED], object)
        self._min_margin = min_margin
        self._quick, self._thorough = (
            [_build_compressor(content, level) for content in dictionaries.values()]
            for level in (_QUICK_LEVEL, _THOROUGH_LEVEL)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        best_indices, (margin, bytes_saved) = np.full(len(texts), -1), np.zeros(
            (2, len(texts))
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
        lowercased = pc.utf8_lower(texts).cast(pa.binary())
        for row in np.flatnonzero(has_letter).tolist() if self._quick else ():
            normalized = b" ".join(
                lowercased[row].as_py().translate(_NON_LETTERS_TO_SPACES).split()
            )
            segments = [
                b" %b %b" % (normalized[start : start + _SEGMENT_BYTES], _PADDING)
                for start in range(0, len(normalized), _SEGMENT_BYTES)
            ]
            prediction = _select_best_compressor(self._quick, segments)
            if prediction[1] < _MIN_CONFIDENT_MARGIN:
                prediction = _select_best_compressor(self._thorough, segments)
            best_indices[row], margin[row], bytes_saved[row] = prediction
        accepted_indices = np.where(margin >= self._min_margin, best_indices, -1)
        labels = [
            pa.array(self._names[indices], pa.string())
            for indices in (accepted_indices, best_indices)
        ]
        return pa.StructArray.from_arrays(
            [*labels, margin, 1 - 4 / (bytes_saved + 4)],
            ["lang", "best_lang", "margin", "score"],
        )


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=_SEGMENT_BYTES, dict_size=len(content)
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _select_best_compressor(
    compressors: list[zstandard.ZstdCompressor], segments: list[bytes]
) -> tuple[int, float, float]:
    """Return the best compressor's index, and its margin and bytes saved over the runner-up."""
    sizes = [
        sum(map(len, map(compressor.compress, segments))) for compressor in compressors
    ]
    best_size, runner_up_size = sorted([*sizes, np.inf])[:2]
    return (
        sizes.index(best_size),
        1 - best_size / runner_up_size,
        runner_up_size - best_size,
    )
