"""Reject repetitive or incompressible texts by how well zstandard compresses them.

Every text is compressed whole and in fixed chunks. The ratio of raw to compressed bytes must
lie in a band that depends on the length, because short texts compress less. The bands are wide by
default; ``fit_bands`` narrows them to the ratios that texts labelled as good have at each length.
Counts of words, symbols, repeated lines and repeated three-word windows go with each verdict, and
two of them reject on their own: fewer than 50 words, or more than half of the words in repeated
windows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.batches import filter_texts, map_texts
from fareline.llm.quality_model import held_out

#: From this many bytes on, the least and the largest ratio that a text or a chunk may have.
WIDE_BANDS = ((0, 0.0, 3.5), (400, 1.1, 3.5), (1_600, 1.35, 4.0), (12_800, 1.4, 5.0))
CHUNK_BYTES = 2_048
#: A fitted band leaves out this share of the good ratios at either end.
TAIL = 0.001
#: It is wider than the ratios seen by this much, as unseen good texts lie a little outside.
MARGIN = 0.02
#: A length with fewer good ratios than this keeps its wide band.
MIN_GOOD_RATIOS = 100
#: A text is rejected when more than this share of its bytes lies in chunks outside their band.
MAX_BAD_SHARE = 0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, bad_chunk_share double, kept boolean"
)

#: The least and the largest ratio by ``length_class``.
Bands = dict[int, tuple[float, float]]


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def _ratio(raw: bytes) -> float:
    return len(raw) / len(_compressor().compress(raw)) if raw else 0.0


def length_class(size: int) -> int:
    """The half powers of two below a number of bytes."""
    return int(2 * math.log2(max(size, 1)))


def _in_band(size: int, ratio: float, bands: Bands) -> bool:
    wide = next(band[1:] for band in reversed(WIDE_BANDS) if size >= band[0])
    least, most = bands.get(length_class(size), wide)
    return least <= ratio <= most


def compressed(raw: bytes) -> tuple[float, list[tuple[int, float]]]:
    """The ratio of the whole text, and the size and ratio of each chunk."""
    ratio = _ratio(raw)
    if len(raw) <= CHUNK_BYTES:
        return ratio, [(len(raw), ratio)] if raw else []
    chunks = [raw[start : start + CHUNK_BYTES] for start in range(0, len(raw), CHUNK_BYTES)]
    return ratio, [(len(chunk), _ratio(chunk)) for chunk in chunks]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    repeated = np.fromiter((counts[w] > 1 for w in windows), dtype=bool, count=len(windows))
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= repeated
    return int(covered.sum())


def base_fails(n_words: int, n_repeated: int) -> bool:
    """Whether a text is too short or repeats too many of its words."""
    return n_words < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * n_words


def judge(text: str, bands: Bands) -> tuple:
    """The values of ``FIELDS`` for one text."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    n_repeated = repeated_words(words)
    base_failed = base_fails(len(words), n_repeated)
    ratio, chunks = compressed(raw)
    bad_share = sum(size for size, r in chunks if not _in_band(size, r, bands)) / max(len(raw), 1)
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
        ratio,
        bad_share,
        not base_failed and bad_share <= MAX_BAD_SHARE and _in_band(len(raw), ratio, bands),
    )


def good_ratios(text: str) -> list[int]:
    """1000 x length class + 100 x ratio of a text and its chunks; nothing if the base rule rejects it."""
    raw = text.encode()
    words = raw.split()
    if base_fails(len(words), repeated_words(words)):
        return []
    ratio, chunks = compressed(raw)
    if len(raw) > CHUNK_BYTES:
        chunks.append((len(raw), ratio))
    return [1_000 * length_class(size) + min(int(100 * r), 999) for size, r in chunks]


def fit_bands(documents: DataFrame, labels: DataFrame) -> Bands:
    """For each length, the band that holds the ratios of nearly all documents labelled as good.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good. All labelled texts count. Their ratios
    are counted in hundredths per length class, so that only this small table, whose size does not
    grow with the documents, reaches the driver. Without labels no band is fitted.
    """
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    ratios = map_texts(documents, ["doc_id"], "text", "ratios array<int>", lambda texts: [list(map(good_ratios, texts))])
    counted = ratios.join(good, "doc_id").select(F.explode("ratios").alias("ratio")).groupBy("ratio").count()
    by_length: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for ratio, count in sorted(map(tuple, counted.collect())):
        by_length[ratio // 1_000].append((ratio % 1_000, count))
    bands = {}
    for length, found in by_length.items():
        below = np.cumsum([count for _, count in found])
        if below[-1] >= MIN_GOOD_RATIOS:
            least, most = np.searchsorted(below, [TAIL * below[-1], (1 - TAIL) * below[-1]])
            bands[length] = (found[least][0] / 100 - MARGIN, (found[most][0] + 1) / 100 + MARGIN)
    return bands


def fit_on_labels(spark: SparkSession, sf_dir: str) -> Bands:
    """Bands of the folder's labelled documents, without those held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return fit_bands(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)


def quality_report(documents: DataFrame, bands: Bands | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and the counts, ratios and verdict of ``FIELDS``.

    Words are runs of anything but ASCII blanks. A null text counts as empty: no words, ratio 0,
    not kept. Repeated rows are judged each by itself; other columns are ignored. A length without
    a fitted band has a wide one.
    """
    fitted = bands or {}
    return map_texts(documents, ["doc_id"], "text", FIELDS, lambda texts: list(zip(*(judge(t, fitted) for t in texts))))


def keep_good_texts(documents: DataFrame, bands: Bands | None = None) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    fitted = bands or {}
    return filter_texts(documents, "text", lambda texts: [judge(text, fitted)[-1] for text in texts])


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    return quality_report(spark.read.parquet(f"{sf_dir}/documents.parquet"), fit_on_labels(spark, sf_dir))
