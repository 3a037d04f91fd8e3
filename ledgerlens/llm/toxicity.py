"""Toxicity by compression distance.

A zstandard dictionary is trained on ordinary text.  The toxic dictionary is the same
one with a word list behind it: the words that toxic texts use markedly more often than
ordinary ones, found in three toxic texts at least.  A document is cut into short
windows; each window is compressed with both, and the bytes that the toxic dictionary
saves over the ordinary one are its gain.
A logistic regression calibrates a document's counts of high-gain windows to a
score between 0 and 1.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import slices, utf8
from ledgerlens.llm.logistic import fit_logistic, sigmoid

#: Bytes from one window to the next, and those it shares with the next.
STEP, OVERLAP = 24, 12
GAINS = range(3, 13)


@dataclass(frozen=True)
class ToxicityModel:
    """The ordinary dictionary, the toxic word list and the calibration weights; picklable, under 100 kB."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=1, write_content_size=False, write_checksum=False, write_dict_id=False,
        dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
    )


def _lengths(compressor: zstandard.ZstdCompressor, data: bytes, windows: np.ndarray) -> np.ndarray:
    out = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, windows.tobytes()), threads=1)
    return np.fromiter((len(out[i]) for i in range(len(out))), np.int64, len(out))


def window_features(texts: pa.Array, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Per text: log counts of windows by gain, and of all windows.  Every window of
    the whole text counts; null and empty texts have none."""
    data, offsets = utf8(pc.utf8_lower(texts))
    sizes = np.diff(offsets)
    counts = -(-sizes // STEP)
    doc = np.repeat(np.arange(len(sizes)), counts)
    start = offsets[doc] + STEP * (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts))
    if len(doc) == 0:
        return np.zeros((len(sizes), len(GAINS) + 1))
    length = np.minimum(STEP + OVERLAP, offsets[doc + 1] - start)
    windows, raw = np.column_stack([start, length]).astype(np.uint64), data.tobytes()
    gain = _lengths(_compressor(ordinary), raw, windows) - _lengths(_compressor(ordinary + toxic), raw, windows)
    columns = [np.bincount(doc, gain >= g, len(sizes)) for g in GAINS] + [counts]
    return np.log1p(np.column_stack(columns))


def _words(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


def _train(texts: list[str], size: int) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    samples = [t.encode() for t in texts if t]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def _toxic_share(toxic: list[str], ordinary: list[str], least: float = 5.0) -> list[str]:
    """The toxic texts without the wording that ordinary texts use as often."""
    a, b = (Counter(w for t in ts for w in _words(t)) for ts in (toxic, ordinary))
    n, m = len(toxic), len(ordinary)

    def marked(w: str) -> bool:
        p = (a[w] + b[w]) / (n + m)
        return a[w] >= 3 and (a[w] / n - b[w] / m) > least * (p * (1 - p) * (1 / n + 1 / m)) ** 0.5

    chosen = {w for w in a if marked(w)}
    return [" " + " ".join(w for w in re.findall(r"\w+", t.lower()) if w in chosen) for t in toxic]


def fit_texts(texts: list[str], labels: list[int], ordinary_chars: int = 4000) -> ToxicityModel:
    """Fit on a sample in memory.  Repeated texts count once; two thirds of the
    sample make the dictionaries, the rest calibrates them.  The ordinary dictionary
    is trained on the first ``ordinary_chars`` characters of each ordinary text."""
    known = sorted(dict(zip(texts, labels, strict=True)).items(), key=lambda x: hash_order(x[0]))
    make, rest = [x for i, x in enumerate(known) if i % 3], known[::3]
    toxic, ordinary = ([t for t, y in make if y == label] for label in (1, 0))
    base = _train([t.lower()[:ordinary_chars] for t in ordinary], 49_152)
    shares = _toxic_share(toxic, ordinary) if toxic and ordinary else toxic
    seen = Counter(w for t in shares for w in set(t.split()))
    extra = (" " + " ".join(w for w, _ in sorted(seen.items(), key=lambda x: (x[1], x[0]))) + " ").encode()[-8192:]
    features = window_features(pa.array([t for t, _ in rest], pa.string()), base, extra)
    return ToxicityModel(base, extra, fit_logistic(features, np.array([y for _, y in rest]), ridge=0.1))


def hash_order(text: str) -> int:
    """A fixed shuffle of texts, the same in every process."""
    return zlib.crc32(text.encode())


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000, max_chars: int = 20_000,
                 ordinary_chars: int = 4000) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) as ``labels`` (doc_id, toxic) mark them.

    The sample is bounded: of each class the ``per_class`` labelled ids that come
    first in hash order, and of each text its first ``max_chars`` characters, of which
    the ordinary dictionary is trained on ``ordinary_chars``.
    Null labels, ids and texts are left out.
    """
    marked = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("doc_id IS NOT NULL")
    chosen = [marked.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id")).limit(per_class) for y in (0, 1)]
    sample = (
        docs.select("doc_id", "text").where("text IS NOT NULL")
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .select(F.substring("text", 1, max_chars).alias("text"), "toxic").toArrow()
    )
    return fit_texts(sample.column("text").to_pylist(), sample.column("toxic").to_pylist(), ordinary_chars)


def toxicity_score(model: ToxicityModel, text: str = "text"):
    """A column: how likely the text of column ``text`` is toxic, 0 to 1.  Null and
    empty texts get the score of a text without windows."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [
                window_features(part.column(0), model.ordinary, model.toxic)
                for part in slices(pa.record_batch([column], ["text"]), "text")
            ]
            x = np.concatenate(parts) if parts else np.zeros((0, len(GAINS) + 1))
            yield pa.array(sigmoid(x @ model.weights[:-1] + model.weights[-1]))

    return score(F.col(text))
