"""Telling good from bad text by how well it compresses.

One compression dictionary is built from text labelled good and one from text
labelled bad. Text that resembles the good examples gets shorter with the good
dictionary. The difference of both compressed sizes, divided by their sum, is
the main evidence; their sum against the text's own size tells repetitive text.
A logistic curve fitted to other labelled texts turns both into the probability
that the text is good.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class that the dictionaries and the curve are fitted to.
MAX_TEXTS = 3000
#: Bytes of one dictionary.
DICTIONARY_BYTES = 112 << 10
#: Text is compressed in blocks of this many bytes, so that the dictionary
#: counts as much at the end of a long text as at its start.
BLOCK_BYTES = 2 << 10
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the logistic curve: a weight for each kind of evidence and a constant."""

    good: bytes
    bad: bytes
    curve: tuple[float, float, float]


#: What is known without examples.
UNDECIDED = QualityModel(b"", b"", (0.0, 0.0, 0.0))


def _evidence(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the compressed sizes' difference over their sum, their sum over
    twice the text's size, and 1. Empty text: as if it did not compress."""
    import zstandard as zstd

    def compressor(content: bytes) -> zstd.ZstdCompressor:
        dictionary = zstd.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        return zstd.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)

    with_good, with_bad = compressor(good), compressor(bad)
    found = np.ones((len(texts), 3))
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        sizes = [0, 0]
        for at in range(0, len(data), BLOCK_BYTES):
            block = data[at : at + BLOCK_BYTES]
            sizes[0] += len(with_good.compress(block))
            sizes[1] += len(with_bad.compress(block))
        found[i, 0] = (sizes[1] - sizes[0]) / max(1, sum(sizes))
        if data:
            # Very short text is longer than itself once compressed; that says nothing.
            found[i, 1] = min(1.0, sum(sizes) / (2 * len(data)))
    return found


def _probability(evidence: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence @ curve, -500, 500)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The weighted logistic curve with a little shrinkage, by Newton steps that never raise the loss."""
    scale = np.append(np.maximum(x[:, :-1].std(axis=0), 1e-6), 1.0)
    rows, at = x / scale, np.zeros(x.shape[1])
    shrink = np.append(np.full(x.shape[1] - 1, 1e-3), 0.0)

    def loss(curve: np.ndarray) -> float:
        value = rows @ curve
        return float(weight @ (np.logaddexp(0, value) - y * value) + shrink @ curve**2 / 2)

    for _ in range(100):
        p = _probability(rows, at)
        gradient = rows.T @ (weight * (y - p)) - shrink * at
        step = np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + np.diag(shrink + 1e-9), gradient)
        while loss(at + step) > loss(at) and np.abs(step).max() > 1e-6:
            step = step / 2
        at = at + step
        if np.abs(step).max() <= 1e-6:
            break
    return at / scale


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", max_texts: int = MAX_TEXTS) -> QualityModel:
    """Fits to the texts of ``docs`` whose ``key`` has a ``quality`` in ``labels`` (1 good, 0 bad).

    Uses about ``max_texts`` whole texts of each class, chosen by a hash of the key:
    two thirds of them build the dictionaries, the rest the curve, in which
    each class weighs as much as it has labels. Null keys, other qualities and
    null or empty texts are left out. Examples of one class only are an error;
    without any, as for empty tables, the model gives every text 0.5.
    """
    import zstandard as zstd

    usable = labels.where(F.col("quality").isin(0, 1) & F.col(key).isNotNull()).select(key, F.col("quality").cast("int"))
    number = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    if not number:
        return UNDECIDED
    if len(number) < 2:
        raise ValueError("labelled texts of either quality are needed")
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    rate = F.when(F.col("quality") == 1, max_texts / number[1]).otherwise(max_texts / number[0])
    # No more labels than the sample asks for: small enough to send to every executor.
    chosen = F.broadcast(usable.where(draw < rate).limit(3 * max_texts))
    text = docs.where(F.length("text") > 0).select(key, "text")
    texts: dict[int, list[str]] = {0: [], 1: []}
    for r in sorted(text.join(chosen, key).select("quality", "text").collect(), key=lambda r: zlib.crc32(r["text"].encode())):
        texts[r["quality"]].append(r["text"])
    if not any(texts.values()):
        return UNDECIDED
    if min(map(len, texts.values())) < 2:
        raise ValueError("at least two labelled texts of either quality are needed")
    dictionaries = {}
    for quality, own in texts.items():
        samples = [t.encode("utf-8") for i, t in enumerate(own) if i % 3]
        size = min(DICTIONARY_BYTES, max(256, sum(map(len, samples)) // 4))
        try:
            dictionaries[quality] = zstd.train_dictionary(size, samples).as_bytes()
        except zstd.ZstdError:
            # Too few examples to train on: they are the dictionary themselves.
            dictionaries[quality] = b"\n".join(samples)[-size:]
    apart = [(t, quality) for quality, own in texts.items() for t in own[::3]]
    y = np.array([quality for _, quality in apart])
    weight = np.where(y == 1, number[1] / (y == 1).sum(), number[0] / (y == 0).sum()) / sum(number.values())
    evidence = _evidence([t for t, _ in apart], dictionaries[1], dictionaries[0])
    return QualityModel(dictionaries[1], dictionaries[0], tuple(_logistic(evidence, y, weight).tolist()))


def score_quality(docs: DataFrame, model: QualityModel, to: str = "score") -> DataFrame:
    """Adds ``to``: how likely ``text`` is good, from 0 to 1.

    Whole texts count. A null or empty text gives no evidence and gets the
    curve's value there. All columns and rows stay, whatever they hold.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            evidence = np.ones((len(texts), 3)) if m == UNDECIDED else _evidence(texts, m.good, m.bad)
            value = _probability(evidence, np.array(m.curve))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], names=[*batch.schema.names, to])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{columns}, `{to}` double")
