"""Scoring texts with an n-gram model that may be larger than any machine.

The model is a trie of word sequences, cut into shards by first word. A shard's
levels hold, for each node, its word within the context above it, a smoothed
probability in one byte, and pointers to what follows; see ``elias_fano``.

Texts are scored in blocks. A block asks the shards about its distinct sequences
once each, however often they occur; one walk down the trie answers for all their
beginnings. What comes back is put together where the block is. Words so frequent
that one shard would be too large for them are spread over all shards, by the word
that follows.

Probabilities are interpolated with absolute discounting: what is taken off the
sequences seen goes to the next shorter context, and in the end to the counts of
single words plus one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.elias_fano import EliasFano, pack_arrays, view_arrays
from surveylake.llm.lineage import cut

#: Characters of a block of texts, and of the texts behind one shard of the model, on average. A longer text is a block of its own.
BLOCK_CHARS = SHARD_CHARS = 8_000_000
#: Frequent words are found in about so many texts; those with a larger share of all words there are spread over the shards.
SAMPLED_TEXTS, FREQUENT = 2000, 0.01
#: Steps of a stored probability or count, per power of ten. The last value stands for a sequence not seen.
STEPS, UNSEEN = 28, 255

#: Digests of the marks before a text, after it, and after that. No word has them but by chance.
START, END, NOTHING = (xxhash.xxh3_64_intdigest(b" " + mark) for mark in (b"start", b"end", b"nothing"))
_LOW = np.uint64(0xFFFFFFFF)


def _codes(values: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(np.log10(values) * STEPS), UNSEEN - 1).astype(np.uint8)


def _values(codes: np.ndarray, sign: int) -> np.ndarray:
    return np.power(10.0, sign * np.arange(256) / STEPS)[codes]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and where each key is among them."""
    by = np.argsort(keys)
    ordered = keys[by]
    new = np.append(True, ordered[1:] != ordered[:-1]) if len(keys) else np.zeros(0, dtype=bool)
    inverse = np.empty(len(keys), dtype=np.int64)
    inverse[by] = np.cumsum(new) - 1
    return ordered[new], inverse


class Trie:
    """One shard: words with exact counts, and below them what follows, level by level."""

    def __init__(self, buffer):
        self.arrays = a = view_arrays(buffer)
        self.words, self.counts, self.discounts = EliasFano(a, "words"), a["counts"], a["discounts"]
        depth = len(self.discounts)
        self.nodes = [EliasFano(a, f"nodes_{k}") for k in range(depth)]
        self.pointers = [EliasFano(a, f"pointers_{k}") for k in range(depth)]

    @staticmethod
    def build(paths: list[np.ndarray], times: np.ndarray) -> bytes:
        """From sequences, a column for each place, the first with whole digests, and how often each was seen."""
        words, at = _distinct(paths[0])
        n = np.bincount(at, times, len(words)).astype(np.int64)
        arrays, discounts = EliasFano.encode(words, "words") | {"counts": n}, []
        for k, column in enumerate(paths[1:]):
            nodes, at = _distinct((at.astype(np.uint64) << np.uint64(32)) | column)
            parent, above = (nodes >> np.uint64(32)).astype(np.int64), n
            n = np.bincount(at, times, len(nodes)).astype(np.int64)
            once, twice = int((n == 1).sum()), int((n == 2).sum())
            discounts.append(min(0.95, max(0.1, once / max(1, once + 2 * twice))))
            arrays |= EliasFano.encode(nodes, f"nodes_{k}")
            arrays |= EliasFano.encode(np.append(0, np.cumsum(np.bincount(parent, minlength=len(above)))), f"pointers_{k}")
            arrays[f"shares_{k}"] = _codes(above[parent] / (n - discounts[-1]))
            arrays[f"times_{k}"] = _codes(n)
        return pack_arrays(arrays | {"discounts": np.array(discounts)})

    def _rest(self, k: int, at: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The share of a context that its followers at level ``k`` leave to shorter contexts."""
        return self.discounts[k] * (self.pointers[k][at + 1] - self.pointers[k][at]).astype(np.int64) / n

    def find_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word is, how often it was seen, and what its followers leave, as a share."""
        at = self.words.find(words)
        seen = at >= 0
        counts, rest = np.zeros(len(at), dtype=np.int64), np.ones(len(at))
        counts[seen] = self.counts[at[seen]]
        rest[seen] = self._rest(0, at[seen], counts[seen])
        return at, counts, rest

    def walk(self, at: np.ndarray, columns: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Goes on from words at ``at``. For each level, the codes of the share that the
        follower has in its context, and of what the context left (not for the first)."""
        for k, column in enumerate(columns):
            inside = at >= 0
            if k:
                rest = np.zeros(len(at), dtype=np.uint8)
                n = _values(self.arrays[f"times_{k - 1}"][at[inside]], 1)
                rest[inside] = _codes(1 / np.minimum(1, self._rest(k, at[inside], n)))
                yield rest
            found = np.full(len(at), -1)
            found[inside] = self.nodes[k].find((at[inside].astype(np.uint64) << np.uint64(32)) | column[inside])
            share = np.full(len(at), UNSEEN, dtype=np.uint8)
            share[found >= 0] = self.arrays[f"shares_{k}"][found[found >= 0]]
            yield share
            at = found


def _word_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all words of ``texts`` after each other, and the number of words of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    ends = np.append(0, np.cumsum(np.asarray(pc.list_value_length(split), dtype=np.int64)))
    before = np.append(0, np.cumsum(np.asarray(real)))
    coded = words.filter(real).dictionary_encode()
    known = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], dtype=np.uint64)
    return known[np.asarray(coded.indices)] if len(known) else known, np.diff(before[ends])


@dataclass
class _Block:
    """Digests of a block's texts, each with a start and an end, and its distinct sequences by shard.

    ``path`` has the sequence that begins at each place but the texts' ends;
    ``group`` has a sequence's first word within its shard.
    """

    digests: np.ndarray
    lengths: np.ndarray
    begins: np.ndarray
    path: np.ndarray
    columns: list[np.ndarray]
    group: np.ndarray
    words: np.ndarray
    shard: np.ndarray

    @staticmethod
    def of(digests: np.ndarray, lengths: np.ndarray, order: int, shards: int, frequent: np.ndarray) -> _Block:
        begins = np.flatnonzero(digests != END)
        padded = np.append(digests, np.full(order, NOTHING, dtype=np.uint64))
        after = [padded[begins + k] for k in range(order)]
        for k in range(2, order):
            after[k] = np.where((after[k - 1] == END) | (after[k - 1] == NOTHING), np.uint64(NOTHING), after[k])
        spread = np.where(np.isin(after[0], frequent), after[1] >> np.uint64(32), np.uint64(0))
        shard = (after[0] + spread) % np.uint64(shards)
        # By shard, then by word: the digest's upper half is enough to tell the words of a shard apart in the block.
        known, word = _distinct(after[0])
        keys, at = _distinct((shard << np.uint64(32)) | word.astype(np.uint64))
        words, of_word = known[(keys & _LOW).astype(np.int64)], (keys >> np.uint64(32)).astype(np.int64)
        columns, group = [], np.arange(len(keys))
        for column in after[1:]:
            keys, at = _distinct((at.astype(np.uint64) << np.uint64(32)) | (column >> np.uint64(32)))
            above = (keys >> np.uint64(32)).astype(np.int64)
            columns = [c[above] for c in columns] + [(keys & _LOW).astype(np.uint32)]
            group = group[above]
        return _Block(digests, lengths, begins, at, columns, group, words, of_word)

    def requests(self) -> Iterator[tuple[int, bytes, bytes, list[bytes], np.ndarray]]:
        """For each shard: the words, how many sequences begin with each, the sequences' other columns, and where they are."""
        edges = np.flatnonzero(np.diff(self.shard, prepend=-1, append=-1))
        sizes = np.bincount(self.group, minlength=len(self.words))
        ends = np.append(0, np.cumsum(sizes))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            own = slice(int(ends[a]), int(ends[b]))
            yield int(self.shard[a]), self.words[a:b].tobytes(), _squeeze(sizes[a:b].astype(np.uint32)), [c[own].tobytes() for c in self.columns], own


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, list]]:
    """Ids, digests with marks, numbers of words, and the third column of so many texts at a time."""
    for batch in batches:
        chars = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0), dtype=np.int64))
        edges = np.flatnonzero(np.diff(chars // BLOCK_CHARS, prepend=-1))
        for a, b in zip(edges, [*edges[1:], batch.num_rows], strict=True):
            digests, lengths = _word_digests(batch.column(1)[a:b])
            first = np.cumsum(lengths) - lengths
            # Each text's end goes before the next one's start.
            places = np.stack([first, first + lengths], axis=1).ravel()
            marked = np.insert(digests, places, np.tile(np.array([START, END], dtype=np.uint64), len(lengths)))
            own = batch.slice(a, b - a)
            yield own.column(0).to_pylist(), marked, lengths, own.column(own.num_columns - 1).to_pylist()


def _squeeze(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.tobytes(), 1)


def _unsqueeze(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


_TO_SHARD = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("words", pa.binary()), ("sizes", pa.binary()), ("columns", pa.list_(pa.binary())), ("times", pa.binary())])
_TO_SHARD_SQL = "shard long, block long, words binary, sizes binary, columns array<binary>, times binary"


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _read_request(row: dict) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    return np.frombuffer(row["words"], "<u8"), _unsqueeze(row["sizes"], "<u4"), [np.frombuffer(c, "<u4") for c in row["columns"]]


def _trie_of(requests: list[dict], order: int) -> bytes:
    """A shard's trie from all blocks' sequences and how often each was seen there."""
    parts = [(*_read_request(r), _unsqueeze(r["times"], "<u4")) for r in requests]
    times = np.concatenate([p[3] for p in parts])
    paths = [np.concatenate([np.repeat(words, sizes) for words, sizes, *_ in parts])]
    paths += [np.concatenate([columns[k] for _, _, columns, _ in parts]) for k in range(order - 1)]
    return Trie.build([p[times > 0] for p in paths], times[times > 0])


#: What is known of a shard besides its trie: words seen, different ones but for the frequent, and those.
_FACTS = "tokens long, types long, frequent array<struct<word: long, n: long, left: double>>"
_BUILT = pa.schema(
    [
        ("shard", pa.int64()), ("trie", pa.binary()), ("tokens", pa.int64()), ("types", pa.int64()),
        ("frequent", pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64()), ("left", pa.float64())]))),
    ]
)


def _facts(trie: Trie, frequent: np.ndarray) -> dict:
    _, counts, rest = trie.find_words(frequent)
    known = [
        {"word": w, "n": n, "left": n * r}
        for w, n, r in zip(frequent.view(np.int64).tolist(), counts.tolist(), rest.tolist(), strict=True)
        if n
    ]
    return {"tokens": int(trie.counts.sum()), "types": len(trie.counts) - len(known), "frequent": known}


@dataclass
class Totals:
    """The number of words seen, ends of texts included, that of different ones, and
    for every frequent word its count and what its followers leave."""

    order: int
    tokens: int
    types: int
    frequent: dict[int, tuple[int, float]]


def _totals(facts: DataFrame, order: int, frequent: np.ndarray) -> Totals:
    tokens, types = facts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    spread = facts.select(F.inline("frequent")).groupBy("word").agg(F.sum("n").alias("n"), F.sum("left").alias("left")).collect()
    known = {r.word & 0xFFFFFFFFFFFFFFFF: (r.n, r.left / r.n) for r in spread}
    known |= {w: (0, 1.0) for w in frequent.tolist() if w not in known}
    return Totals(order, tokens, types + len(spread), known)


@dataclass
class LanguageModel:
    """A model of texts: ``table`` has a row per shard with its trie."""

    table: DataFrame
    shards: int
    totals: Totals


def _frequent_words(docs: DataFrame, rows: int) -> np.ndarray:
    """Words with a large share in a sample of texts. They only decide where counts are kept."""
    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(max(rows, 1))) < SAMPLED_TEXTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, digests, *_ in _blocks(batches):
            words, at = _distinct(digests)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.bincount(at))], ["word", "n"])

    counted = sample.select("doc_id", "text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = counted.agg(F.sum("n").alias("total"))
    rows = counted.join(F.broadcast(total)).where(F.col("n") > FREQUENT * F.col("total")).select("word").collect()
    return np.array([r.word for r in rows], dtype=np.int64).view(np.uint64)


def _layout(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Words to spread over the shards, and the number of shards."""
    rows, chars = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return _frequent_words(docs, rows), 1 + chars // SHARD_CHARS


def fit_language_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Counts all sequences of up to ``order`` words in all texts and keeps them as tries.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are what white
    space of ASCII separates, with A-Z lower-cased. A null or empty text is an end
    alone. Without texts, all words are equally unlikely.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    frequent, shards = _layout(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, digests, lengths, _ in _blocks(batches):
            block = _Block.of(digests, lengths, order, shards, frequent)
            times = np.bincount(block.path).astype(np.uint32)
            yield _rows([(s, None, words, sizes, columns, _squeeze(times[own])) for s, words, sizes, columns, own in block.requests()], _TO_SHARD)

    def build(rows: pa.Table) -> pa.Table:
        requests = rows.to_pylist()
        trie = _trie_of(requests, order)
        return pa.Table.from_pylist([{"shard": requests[0]["shard"], "trie": trie, **_facts(Trie(trie), frequent)}], _BUILT)

    counted = docs.mapInArrow(count, _TO_SHARD_SQL)
    table = cut(counted.groupBy("shard").applyInArrow(build, f"shard long, trie binary, {_FACTS}"))
    return LanguageModel(table.select("shard", "trie"), shards, _totals(table, order, frequent))


_ANSWER = pa.schema(
    [("block", pa.int64()), ("shard", pa.int64()), ("counts", pa.binary()), ("rest", pa.binary()), ("codes", pa.list_(pa.binary()))]
)
_ANSWER_SQL = "block long, shard long, counts binary, rest binary, codes array<binary>"
_BLOCK = pa.schema(
    [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learnt", pa.list_(pa.bool_())), ("lengths", pa.binary()), ("words", pa.binary()), ("places", pa.binary())]
)
_BLOCK_SQL = "block long, doc_ids array<long>, learnt array<boolean>, lengths binary, words binary, places binary"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _kept_blocks(docs: DataFrame) -> DataFrame:
    """The blocks of texts with ``doc_id``, ``text`` and ``learnt``, kept so that answers find them again."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for k, (ids, digests, lengths, learnt) in enumerate(_blocks(batches)):
            words, at = _distinct(digests)
            yield _rows([(task + k, ids, learnt, lengths.tobytes(), words.tobytes(), _squeeze(at.astype(np.uint32)))], _BLOCK)

    return cut(docs.mapInArrow(read, _BLOCK_SQL))


def _requests(blocks: DataFrame, order: int, shards: int, frequent: np.ndarray) -> DataFrame:
    """What every block asks every shard, and how often its learnt texts have each sequence."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = _block_of(row, order, shards, frequent)
            of_place = np.repeat(np.array(row["learnt"], dtype=bool), block.lengths + 1)
            times = np.bincount(block.path, of_place).astype(np.uint32)
            for shard, words, sizes, columns, own in block.requests():
                yield _rows([(shard, row["block"], words, sizes, columns, _squeeze(times[own]))], _TO_SHARD)

    return blocks.mapInArrow(ask, _TO_SHARD_SQL)


def _block_of(row: dict, order: int, shards: int, frequent: np.ndarray) -> _Block:
    digests = np.frombuffer(row["words"], "<u8")[_unsqueeze(row["places"], "<u4")]
    return _Block.of(digests, np.frombuffer(row["lengths"], "<i8"), order, shards, frequent)


def _answer(trie: Trie, request: dict) -> tuple:
    words, sizes, columns = _read_request(request)
    at, counts, rest = trie.find_words(words)
    codes = [c.tobytes() for c in trie.walk(np.repeat(at, sizes), columns)]
    return request["block"], request["shard"], _squeeze(counts), _squeeze(_codes(1 / rest)), codes


def _put_together(blocks: DataFrame, answers: DataFrame, shards: int, totals: Totals) -> DataFrame:
    """Every block meets the answers to it."""
    frequent = np.array(sorted(totals.frequent), dtype=np.uint64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, answers = None, []
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["shard"] is not None:
                answers.append(row)
                continue
            if block:
                yield _scored(block["doc_ids"], _block_of(block, totals.order, shards, frequent), answers, totals)
            block, answers = row, []
        if block:
            yield _scored(block["doc_ids"], _block_of(block, totals.order, shards, frequent), answers, totals)

    joined = blocks.drop("learnt").unionByName(answers, allowMissingColumns=True)
    return joined.repartition("block").sortWithinPartitions("block", F.col("shard").asc_nulls_first()).mapInArrow(score, SCORES)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every text's log10 probability.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``SCORES``:
    the number of words, the end included, how many of them the model has seen,
    the log10 probability by single words alone, and by the whole model. Repeated
    rows are scored each; no texts give no rows.
    """
    order, frequent = model.totals.order, np.array(sorted(model.totals.frequent), dtype=np.uint64)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard's trie comes before the requests to it; a shard without one has seen nothing.
        shard, trie = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                if row["trie"][0].is_valid:
                    shard, trie = row["shard"][0].as_py(), Trie(row["trie"][0].as_buffer())
                    continue
                request = row.to_pylist()[0]
                if request["shard"] != shard:
                    none = np.zeros(0, dtype=np.uint64)
                    shard, trie = request["shard"], Trie(Trie.build([none] * order, none))
                yield _rows([_answer(trie, request)], _ANSWER)

    blocks = _kept_blocks(docs.select(F.col("doc_id").cast("long"), "text", F.lit(False).alias("learnt")))
    asked = _requests(blocks, order, model.shards, frequent).drop("times")
    both = model.table.unionByName(asked, allowMissingColumns=True)
    answers = both.repartition("shard").sortWithinPartitions("shard", F.col("trie").isNull()).mapInArrow(answer, _ANSWER_SQL)
    return _put_together(blocks, answers, model.shards, model.totals)


def score_corpus(docs: DataFrame, learnt: str, order: int = 2) -> tuple[DataFrame, Totals]:
    """What ``fit_language_model`` on the texts where column ``learnt`` is true and
    ``score_texts`` on all of them give, and the model's totals.

    Texts are read once, and the shards answer while they have their counts at hand.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col(learnt), F.lit(False)).alias("learnt"))
    frequent, shards = _layout(docs)

    def build_and_answer(rows: pa.Table) -> pa.Table:
        requests = rows.to_pylist()
        trie = Trie(_trie_of(requests, order))
        answers = pa.Table.from_batches([_rows([_answer(trie, r)], _ANSWER) for r in requests])
        facts = pa.Table.from_pylist([_facts(trie, frequent)], pa.schema(list(_BUILT)[2:]))
        return pa.concat_tables([answers, facts], promote_options="default")

    blocks = _kept_blocks(docs)
    answers = cut(_requests(blocks, order, shards, frequent).groupBy("shard").applyInArrow(build_and_answer, f"{_ANSWER_SQL}, {_FACTS}"))
    totals = _totals(answers.where("block is null"), order, frequent)
    answers = answers.where("block is not null").select("block", "shard", "counts", "rest", "codes")
    return _put_together(blocks, answers, shards, totals), totals


def _scored(ids: list, block: _Block, answers: list[dict], totals: Totals) -> pa.RecordBatch:
    """Puts the shards' answers, in their order, together with the texts of a block."""
    order = totals.order
    counts = np.concatenate([_unsqueeze(a["counts"], "<i8") for a in answers])
    rest = _values(np.concatenate([_unsqueeze(a["rest"], "u1") for a in answers]), -1)
    codes = [np.concatenate([np.frombuffer(a["codes"][k], "u1") for a in answers]) for k in range(2 * order - 3)]
    part = np.ones(len(counts))
    for word, (n, left) in totals.frequent.items():
        # Of a frequent word, a shard only knows the part followed by its own words.
        own = block.words == np.uint64(word)
        part[own], counts[own], rest[own] = counts[own] / max(n, 1), n, left
    group = block.group[block.path]

    # A place's token is the word that begins there; a text's end was counted by its start.
    n_tokens = block.lengths + 1
    starts = np.cumsum(block.lengths + 2) - block.lengths - 2
    seen = np.zeros(len(block.digests), dtype=np.int64)
    seen[block.begins] = counts[group]
    seen[starts + block.lengths + 1] = seen[starts]
    single = (seen + 1) / (totals.tokens + totals.types + 1)
    known, base, whole = seen > 0, np.log10(single), single.copy()
    place_rest, place_codes = np.ones(len(seen)), []
    place_rest[block.begins] = rest[group]
    for k, code in enumerate(codes):
        values = np.where(code == UNSEEN, 0.0, _values(code, -1))
        if k == 0:
            values = values * part[block.group]
        at = np.zeros(len(seen))
        at[block.begins] = values[block.path]
        place_codes.append(at)
    inside = np.arange(len(seen)) - np.repeat(starts, block.lengths + 2)
    whole[1:] = place_codes[0][:-1] + place_rest[:-1] * single[1:]
    for k in range(1, order - 1):
        left, share = place_codes[2 * k - 1], place_codes[2 * k]
        longer = share[: -1 - k] + np.where(left[: -1 - k] > 0, left[: -1 - k], 1.0) * whole[1 + k :]
        whole[1 + k :] = np.where(inside[1 + k :] > k, longer, whole[1 + k :])
    is_token = inside > 0
    sums = [np.add.reduceat(np.where(is_token, x, 0), starts) for x in (known.astype(np.int64), base, np.log10(whole))]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), *[pa.array(x) for x in (n_tokens, *sums)]], ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    )
