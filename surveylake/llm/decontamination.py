"""Finding benchmark items that stand in documents, also edited ones.

The CGK embedding turns a sequence of words into a longer one: a walk writes the
word it stands on and moves on or stays, as a random function of word and step
says. Two walks over sequences that differ by a few inserted, deleted or changed
words soon run side by side again, so a small edit distance becomes a small
number of different places. A few places drawn from the embedding are then a
bucket that similar sequences often share. Buckets are drawn until edited copies
of the items themselves meet them in all but ``1 - RECALL`` of the cases.

Windows as long as the items are embedded wherever a document has three
neighbouring words of an item: with at most a quarter of its words edited, three
in a row are always left. Windows that share a bucket with an item are compared
with it exactly, by the edit distance in words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.shingles import mixed, word_hashes

#: Words that may be changed, inserted or deleted, as a share of the item's.
MAX_EDITS = 0.25
#: Share of edited copies that the buckets find, as measured on the items.
RECALL = 0.99
#: Places of the embedding that make a bucket, and buckets drawn from one walk.
PLACES, BUCKETS_PER_WALK = 2, 12
#: If so many walks don't reach the recall, the search would be too slow to be of use: an error.
MAX_WALKS = 100
#: Shorter items may have no three words in a row left when edited, so only exact copies of them are found.
MIN_WORDS = 9
#: Still shorter ones are common phrases and no evidence.
MIN_EXACT_WORDS = 4
#: Items searched for in one pass over the documents.
ITEMS_AT_ONCE = 20_000

LEAKS = "doc_id long, item_id long, first_word long, n_words long, edits long"


def edit_distance(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """The least edits that turn ``item`` into a part of ``words``, and that part's start and end."""
    width = np.arange(len(words) + 1)
    cost, start = np.zeros(len(words) + 1, dtype=np.int64), width.copy()
    for i, word in enumerate(item, 1):
        # From above, or diagonally; then along the row, where each step costs one.
        change = cost[:-1] + (words != word)
        best, origin = cost + 1, start.copy()
        best[0] = i
        better = change <= best[1:]
        best[1:][better], origin[1:][better] = change[better], start[:-1][better]
        least = np.minimum.accumulate(best - width)
        source = np.maximum.accumulate(np.where(best - width == least, width, 0))
        cost, start = least + width, origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


class ItemIndex:
    """The items' buckets, and where their words in threes stand."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = [item_id for item_id, _ in items]
        self.words = [words for _, words in items]
        anchors = defaultdict(set)
        for words in self.words:
            for k, three in enumerate(self._threes(words).tolist()):
                anchors[three].add((k, len(words)))
        rows = [(three, k, n) for three, found in sorted(anchors.items()) for k, n in sorted(found)]
        self.anchors = np.array([r[0] for r in rows], dtype=np.uint64)
        self.shift, self.length = (np.array([r[i] for r in rows], dtype=np.int64) for i in (1, 2))
        self.walks = 1
        all_words = np.concatenate(self.words)
        sizes = np.array([len(w) for w in self.words])
        starts = np.cumsum(sizes) - sizes
        copies, copy_starts = self._edited_copies()
        missed = np.ones(len(self.words), dtype=bool)
        keys = []
        for walk in range(MAX_WALKS):
            own = self._buckets(all_words, starts, sizes, walk)
            keys.append(own)
            missed &= (own != self._buckets(copies, copy_starts, sizes, walk)).all(axis=1)
            self.walks = walk + 1
            if missed.mean() <= 1 - RECALL:
                break
        else:
            raise RuntimeError(f"{missed.mean():.1%} of edited items share no bucket with their original after {MAX_WALKS} walks")
        flat = np.concatenate(keys, axis=1)
        order = np.argsort(flat, axis=None, kind="stable")
        self.keys, self.owner = flat.ravel()[order], order // flat.shape[1]

    def _edited_copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Every item with as many random edits as are allowed."""
        random = np.random.default_rng(1)
        copies = []
        for words in self.words:
            copy = words.tolist()
            for _ in range(int(MAX_EDITS * len(words))):
                at, kind = int(random.integers(len(copy))), int(random.integers(3))
                new = [int(random.integers(1 << 62))] if kind != 1 else []
                copy[at : at + (kind != 2)] = new
            copies.append(np.array(copy, dtype=np.uint64))
        sizes = np.array([len(c) for c in copies])
        return np.concatenate(copies), np.cumsum(sizes) - sizes

    @staticmethod
    def _threes(words: np.ndarray) -> np.ndarray:
        """Hashes of three neighbouring words."""
        return mixed((words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(3) + words[2:])

    @staticmethod
    def _buckets(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, walk: int) -> np.ndarray:
        """Bucket keys of the windows of ``sizes`` words from ``starts``, one column per bucket."""
        steps = 2 * int(sizes.max())
        at = starts.astype(np.int64)
        last = len(words) - 1
        path = np.empty((steps, len(starts)), dtype=np.int64)
        factors = mixed(np.arange(1, steps + 1, dtype=np.uint64) + np.uint64(walk << 32)) | np.uint64(1)
        for step in range(steps):
            path[step] = at
            at = np.minimum(at + ((words[at] * factors[step]) >> np.uint64(63)).astype(np.int64), last)
        random = np.random.default_rng(walk)
        keys = np.empty((len(starts), BUCKETS_PER_WALK), dtype=np.uint64)
        columns = np.arange(len(starts))
        for b in range(BUCKETS_PER_WALK):
            key = sizes.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(walk * BUCKETS_PER_WALK + b)
            for place in random.random(PLACES):
                key = mixed(key + words[path[(place * 2 * sizes).astype(np.int64), columns]])
            keys[:, b] = key
        return keys

    def search(self, words: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, item id, first word, number of words and edits of every leak.

        ``begin`` says where each text's words start in ``words``. An item is
        reported once for each text, where it was found with the fewest edits.
        """
        if len(words) < 3:
            return
        threes = self._threes(words)
        low = np.searchsorted(self.anchors, threes, side="left")
        hits = np.flatnonzero(self.anchors[np.minimum(low, len(self.anchors) - 1)] == threes)
        low, count = low[hits], np.searchsorted(self.anchors, threes[hits], side="right") - low[hits]
        each = np.repeat(np.arange(len(hits)), count)
        anchor = low[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        text = np.searchsorted(begin, hits[each], side="right") - 1
        start = np.maximum(hits[each] - self.shift[anchor], begin[text])
        windows = np.unique(np.stack([start, self.length[anchor], text], axis=1), axis=0)
        if not len(windows):
            return
        candidates = set()
        for walk in range(self.walks):
            keys = self._buckets(words, windows[:, 0], windows[:, 1], walk)
            at = np.searchsorted(self.keys, keys)
            window, bucket = np.nonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == keys)
            for w, k in zip(window.tolist(), at[window, bucket].tolist(), strict=True):
                key = self.keys[k]
                while k < len(self.keys) and self.keys[k] == key:
                    candidates.add((int(windows[w, 2]), int(self.owner[k]), int(windows[w, 0])))
                    k += 1
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, i, s in sorted(candidates):
            item = self.words[i]
            most = int(MAX_EDITS * len(item))
            if (t, i) in best and best[t, i][0] == 0:
                continue
            first = max(int(begin[t]), s - most)
            region = words[first : min(int(begin[t + 1]), s + len(item) + 2 * most)]
            # Words of the item that the text lacks are edits in any case.
            if len(item) - np.isin(item, region).sum() > most:
                continue
            edits, a, b = edit_distance(item, region)
            if edits <= most and ((t, i) not in best or edits < best[t, i][0]):
                best[t, i] = (edits, first + a - int(begin[t]), b - a)
        for (t, i), (edits, a, n) in best.items():
            yield t, self.ids[i], a, n, edits


class ShortItems:
    """Items of few words, by a hash of all of them."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.by_length: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, words in items:
            self.by_length[len(words)][int(self._runs(words, len(words))[0])].append(item_id)
        self.by_length = {n: dict(found) for n, found in self.by_length.items()}

    @staticmethod
    def _runs(words: np.ndarray, n: int) -> np.ndarray:
        """Hashes of all runs of ``n`` words."""
        runs = np.zeros(len(words) - n + 1, dtype=np.uint64)
        for k in range(n):
            runs = mixed(runs * np.uint64(3) + words[k : len(words) - n + 1 + k])
        return runs

    def search(self, words: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Like ``ItemIndex.search``: each text's first exact copy of each item."""
        for n, items in self.by_length.items():
            if len(words) < n:
                continue
            runs = self._runs(words, n)
            seen = set()
            for at in np.flatnonzero(np.isin(runs, np.array(list(items), dtype=np.uint64))).tolist():
                text = int(np.searchsorted(begin, at, side="right")) - 1
                if at + n > begin[text + 1] or (text, runs[at]) in seen:
                    continue
                seen.add((text, runs[at]))
                for item_id in items[int(runs[at])]:
                    yield text, item_id, at - int(begin[text]), n, 0


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that stands in it (``LEAKS``).

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``; other columns
    are ignored. Case of A-Z and white space do not count. At most ``MAX_EDITS``
    of the item's words may differ; of items with fewer than ``MIN_WORDS`` words
    only exact copies are found. Null texts and items with fewer than
    ``MIN_EXACT_WORDS`` words have no leaks; equal items are found each. Repeated
    documents are reported as often as they occur. Items are gone through in
    blocks of ``ITEMS_AT_ONCE``, each against all documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], LEAKS)
    rows = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").toLocalIterator()
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        items, short = [], []
        for first, words, begin in word_hashes(pa.array([r["text"] for r in block])):
            for k in range(len(begin) - 1):
                item = block[first + k]["item_id"], words[begin[k] : begin[k + 1]]
                if len(item[1]) >= MIN_WORDS:
                    items.append(item)
                elif len(item[1]) >= MIN_EXACT_WORDS:
                    short.append(item)
        if items:
            found = found.union(_search(texts, ItemIndex(items)))
        if short:
            found = found.union(_search(texts, ShortItems(short)))
    return found


def _search(texts: DataFrame, index: ItemIndex | ShortItems) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0), []
            for first, words, begin in word_hashes(batch.column(1)):
                rows += [(ids[first + t].as_py(), *leak) for t, *leak in shared.value.search(words, begin)]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            names = ["doc_id", "item_id", "first_word", "n_words", "edits"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return texts.mapInArrow(run, LEAKS)
