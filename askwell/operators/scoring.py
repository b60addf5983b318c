"""Scores of a block of queries with a block of items, inside one task.

A matrix product in single precision finds, tile by tile, the pairs that can
rank.  Only those are scored again, pair by pair in double precision, so a
pair's score is the same in whatever block it is scored, and equal scores
are ordered by the tie columns, never by rounding noise.
"""

from __future__ import annotations

import sys
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

from askwell.sources.files import file_system

# Items and queries per tile: a tile of scores stays in the processor's cache.
ITEMS_AT_ONCE = 1024
QUERIES_AT_ONCE = 512
# With lists, a query meets only a few items at a time, so more queries share a tile.
VISITORS_AT_ONCE = 2048
# Items that set a query's first k scores, by double-precision products.
ITEMS_TO_START = 512
# Queries that a task holds while it goes through the items.
QUERIES_AT_A_PASS = 32_768
# Most rows in one returned frame, where every pair is returned.
ROWS_PER_FRAME = 262_144
# Pairs that wait before they are scored exactly.
WAITING_PAIRS = 4096
# Room for single-precision rounding, for scores up to 1.
ROUGH_SLACK = 1e-5

# Sort key of a NULL score: below every real score (|score| stays small).
NULL_RANK_KEY = -1e300

# Candidates within this much of a row's k-th best matrix-product score (or
# of a cosine bound) are re-scored exactly: a matrix product's last bits
# depend on the block shape, far below this slack.
TIE_SLACK = 1e-12
# Cells re-scored per step, bounding the temporary (cells x dimension) array.
RESCORE_CELLS = 65_536


def _cell_key(spec, dots, cos, bonus, q_ids, first_tie, slack: float = 0.0):
    """Ranking key per cell: the score, NULL_RANK_KEY for a zero dot, -inf if excluded.

    ``slack`` relaxes the cosine bounds, for choosing candidates from
    approximate products.
    """
    zero = dots == 0.0
    excluded = np.zeros(np.broadcast(dots, first_tie).shape, dtype=bool)
    if not spec.keep_null:
        excluded |= zero
    if spec.min_cosine is not None:
        excluded |= ~(cos > spec.min_cosine - slack)
    if spec.cosine_at_least is not None:
        excluded |= ~(cos >= spec.cosine_at_least - slack)
    if spec.exclude_self:
        excluded |= q_ids == first_tie
    key = np.where(zero, NULL_RANK_KEY, cos + bonus)
    return np.where(excluded, -np.inf, key)


def _candidates(rough_key, k: int):
    """Cells worth exact scoring: those near each row's k-th best."""
    kk = min(k, rough_key.shape[1])
    kth = -np.partition(-rough_key, kk - 1, axis=1)[:, kk - 1]
    return np.nonzero(np.isfinite(rough_key) & (rough_key >= kth[:, None] - TIE_SLACK))


def _exact_dots(Q, I, r, c):
    """Dot products of the given cells, each summed over the dimension in a fixed order."""
    out = np.empty(len(r), dtype=np.float64)
    for lo in range(0, len(r), RESCORE_CELLS):
        hi = lo + RESCORE_CELLS
        out[lo:hi] = (Q[r[lo:hi]] * I[c[lo:hi]]).sum(axis=1)
    return out


def _best_per_row(rows, key, tie_pos, k: int, nq: int):
    """Indices of each row's best ``k`` cells: key descending, then ``tie_pos``."""
    order = np.lexsort((tie_pos, -key, rows))
    ranked_rows = rows[order]
    starts = np.searchsorted(ranked_rows, np.arange(nq))
    rank = np.arange(len(order)) - starts[ranked_rows]
    return order[rank < k]


def _first_copies(rows, n: int):
    """Positions of the first ``n`` of all equal ``rows``, ascending."""
    factors = np.random.default_rng(0).integers(0, 2**63, rows.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    order = np.argsort((rows.view(np.uint64) * factors).sum(axis=1), kind="stable")
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[order[1:]] != rows[order[:-1]]).any(axis=1)
    place = np.arange(len(rows))
    return np.sort(order[place - np.maximum.accumulate(np.where(new, place, 0)) < n])


def _unit(vectors, norms):
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        return np.nan_to_num(vectors / norms[:, None], posinf=0.0, neginf=0.0)


class Items:
    """A block of items in tie order, or list by list where there are lists."""

    def __init__(self, row, spec, tie_cols: list[str]):
        ties = [np.asarray(getattr(row, f"i_{c}"), dtype=np.int64) for c in tie_cols]
        order = np.lexsort(tuple(reversed(ties)))
        vecs = np.asarray(row.i_vecs, dtype=np.float64).reshape(len(order), -1)
        bonus = np.asarray(row.i_bonus, dtype=np.float64)
        if spec.k is not None:
            # Of equal items only the first k can rank; one more, as a query may skip itself.
            order = order[_first_copies(np.column_stack([vecs, bonus])[order], spec.k + 1)]
        self.tie_pos = np.arange(len(order))
        self.leaders = None
        if hasattr(row, "leaders"):
            self.leaders = np.asarray(row.leaders, dtype=np.int64)
            lists = np.asarray(row.i_list_id, dtype=np.int64)[order]
            self.tie_pos = np.argsort(lists, kind="stable")
            order, lists = order[self.tie_pos], lists[self.tie_pos]
            self.centres = np.asarray(row.centres, dtype=np.float64).reshape(len(self.leaders), vecs.shape[1])
            self.boosts = np.asarray(row.boosts, dtype=np.float64)
            self.starts, self.ends = (np.searchsorted(lists, self.leaders, side) for side in ("left", "right"))
        self.ties = [t[order] for t in ties]
        self.vecs, self.bonus = vecs[order], bonus[order]
        self.norms = np.sqrt((self.vecs * self.vecs).sum(axis=1))
        self.rough = np.column_stack([_unit(self.vecs, self.norms), self.bonus]).astype(np.float32)
        self.slack = ROUGH_SLACK * (1 + np.abs(self.bonus).max(initial=0.0))

    def visitors(self, unit_queries, n_probe: int):
        """Which query visits which list: those of the ``n_probe`` most promising leaders."""
        cos = unit_queries @ _unit(self.centres, np.sqrt((self.centres * self.centres).sum(axis=1))).T
        promise = np.where(cos == 0.0, -np.inf, cos + self.boosts)
        if n_probe < promise.shape[1]:
            kth = -np.partition(-promise, n_probe - 1, axis=1)[:, n_probe - 1]
            return (promise >= kth[:, None]) & np.isfinite(promise)
        return np.isfinite(promise)

    def meetings(self, unit_queries, n_probe: int | None):
        """Query rows, and the range of items that they meet, a tile at a time."""
        if self.leaders is None:
            everyone = np.arange(len(unit_queries))
            yield everyone, 0, min(ITEMS_TO_START, len(self.bonus))
            for lo in range(ITEMS_TO_START, len(self.bonus), ITEMS_AT_ONCE):
                yield everyone, lo, min(lo + ITEMS_AT_ONCE, len(self.bonus))
        elif len(self.leaders):
            visits = self.visitors(unit_queries, n_probe)
            for number in np.flatnonzero(self.ends > self.starts):
                rows = np.flatnonzero(visits[:, number])
                for lo in range(self.starts[number], self.ends[number] if len(rows) else 0, ITEMS_AT_ONCE):
                    yield rows, lo, min(lo + ITEMS_AT_ONCE, self.ends[number])


class Best:
    """Each query's best ``k`` items so far, and the score that another one needs."""

    def __init__(self, spec, q_ids, Q, items: Items, needed=None):
        self.spec, self.q_ids, self.Q, self.items = spec, q_ids, Q, items
        self.norms = np.sqrt((Q * Q).sum(axis=1))
        self.cells = [np.empty(0, dtype=np.int64)] * 2 + [np.empty(0)] * 3
        self.needed = np.full(len(Q), -np.inf) if needed is None else needed.copy()
        self.waiting, self.n_waiting = [], 0

    def add(self, r, c):
        self.waiting.append((r, c))
        self.n_waiting += len(r)
        if self.n_waiting > WAITING_PAIRS:
            self.settle()

    def settle(self):
        """Score the waiting pairs exactly and keep each query's best."""
        if not self.waiting:
            return
        r, c = (np.concatenate(part) for part in zip(*self.waiting))
        self.waiting, self.n_waiting = [], 0
        new = score_cells(self.spec, self.q_ids, self.Q, self.norms, self.items, r, c)
        cells = [np.concatenate(pair) for pair in zip(self.cells, new)]
        keep = _best_per_row(cells[0], cells[4], self.items.tie_pos[cells[1]], self.spec.k, len(self.Q))
        self.cells = [x[keep] for x in cells]
        found = np.bincount(self.cells[0], minlength=len(self.Q))
        full = found == self.spec.k
        kth = self.cells[4][np.cumsum(found)[full] - 1]
        self.needed[full] = np.maximum(self.needed[full], np.where(kth > NULL_RANK_KEY, kth, -np.inf))


def score_cells(spec, q_ids, Q, q_norms, items: Items, r, c):
    """``r, c, dots, cosines, keys`` of those of the given pairs that ``spec`` admits."""
    dots = _exact_dots(Q, items.vecs, r, c)
    with np.errstate(divide="ignore", invalid="ignore"):
        cos = dots / (q_norms[r] * items.norms[c])
    key = _cell_key(spec, dots, cos, items.bonus[c], q_ids[r], items.ties[0][c])
    ok = np.isfinite(key)
    return [x[ok] for x in (r, c, dots, cos, key)]


def _ranked(spec, q_ids, Q, items: Items, n_probe: int | None, needed=None):
    """The best ``k`` items of each query of a few, as cells; items below the ``needed`` scores may be missing."""
    best = Best(spec, q_ids, Q, items, needed)
    unit = _unit(Q, best.norms)
    rough = np.column_stack([unit, np.ones(len(Q))]).astype(np.float32)
    zero = best.norms == 0.0
    if zero.any() and items.leaders is None:
        # Such queries score NULL with everything: the first items answer them.
        first = np.arange(min(spec.k + 1, len(items.bonus)))
        best.add(np.repeat(np.flatnonzero(zero), len(first)), np.tile(first, zero.sum()))
        best.settle()
    for rows, lo, hi in items.meetings(unit, n_probe):
        needed = best.needed[rows]
        # Queries without k scores yet have nothing to compare rough scores with.
        unsure, sure = rows[(needed == -np.inf) & ~zero[rows]], rows[needed > -np.inf]
        if len(unsure):
            dots = Q[unsure] @ items.vecs[lo:hi].T
            with np.errstate(divide="ignore", invalid="ignore"):
                cos = dots / (best.norms[unsure, None] * items.norms[None, lo:hi])
            key = _cell_key(spec, dots, cos, items.bonus[None, lo:hi], q_ids[unsure, None], items.ties[0][None, lo:hi], TIE_SLACK)
            r, c = _candidates(key, spec.k)
            best.add(unsure[r], c + lo)
            best.settle()
        if len(sure) == 0:
            continue
        scores = rough[sure] @ items.rough[lo:hi].T
        needed = (best.needed[sure] - items.slack).astype(np.float32)
        hit = np.flatnonzero(scores.max(axis=1) >= needed)
        if len(hit):
            r, c = np.divmod(np.flatnonzero(scores[hit] >= needed[hit, None]), hi - lo)
            best.add(sure[hit[r]], c + lo)
    best.settle()
    return best.cells


def _within_bounds(spec, q_ids, Q, items: Items):
    """All pairs within the cosine limits of ``spec``, a few at a time, as cells."""
    limit = max(c for c in (spec.min_cosine, spec.cosine_at_least) if c is not None) - ROUGH_SLACK
    norms = np.sqrt((Q * Q).sum(axis=1))
    rough = _unit(Q, norms).astype(np.float32)
    for lo in range(0, len(items.bonus), ITEMS_AT_ONCE):
        r, c = np.nonzero(rough @ items.rough[lo : lo + ITEMS_AT_ONCE, :-1].T >= np.float32(limit))
        yield score_cells(spec, q_ids, Q, norms, items, r, c + lo)


def _every_pair(spec, q_ids, Q, items: Items):
    """All pairs, a few at a time, as cells; the matrix product's values serve, as nothing is ranked."""
    norms = np.sqrt((Q * Q).sum(axis=1))
    step = max(1, ROWS_PER_FRAME // len(Q))
    for lo in range(0, len(items.bonus), step):
        part = slice(lo, lo + step)
        dots = Q @ items.vecs[part].T
        with np.errstate(divide="ignore", invalid="ignore"):
            cos = dots / (norms[:, None] * items.norms[None, part])
        key = _cell_key(spec, dots, cos, items.bonus[None, part], q_ids[:, None], items.ties[0][None, part])
        r, c = np.nonzero(np.isfinite(key))
        yield r, c + lo, dots[r, c], cos[r, c], key[r, c]


class Leading:
    """The best ``k`` items of a few queries over all blocks met so far.

    What is found in one block is what items of the next ones have to reach.
    """

    def __init__(self, spec, q_ids, Q):
        self.spec, self.q_ids, self.Q = spec, q_ids, Q
        self.found = None
        self.needed = np.full(len(Q), -np.inf)

    def meet(self, items: Items, n_probe: int | None) -> None:
        r, c, dots, cos, key = _ranked(self.spec, self.q_ids, self.Q, items, n_probe, self.needed)
        found = [r, key, dots, cos, items.bonus[c], *(t[c] for t in items.ties)]
        if self.found:
            found = [np.concatenate(pair) for pair in zip(self.found, found)]
        order = np.lexsort((*reversed(found[5:]), -found[1], found[0]))
        rows = found[0][order]
        rank = np.arange(len(order)) - np.searchsorted(rows, np.arange(len(self.Q)))[rows]
        self.found = [x[order[rank < self.spec.k]] for x in found]
        held = np.bincount(self.found[0], minlength=len(self.Q))
        full = held == self.spec.k
        kth = self.found[1][np.cumsum(held)[full] - 1]
        self.needed[full] = np.where(kth > NULL_RANK_KEY, kth, -np.inf)


def _vectors(column: pa.ChunkedArray, rows: int):
    return np.asarray(column.combine_chunks().flatten(), dtype=np.float64).reshape(rows, -1)


def _longs(column: pa.ChunkedArray):
    """Ids as numbers; a missing id counts as the smallest number."""
    return column.fill_null(np.iinfo(np.int64).min).to_numpy()


def stored_files(store: fs.FileSystem, folder: str) -> list[str]:
    """The Parquet files that Spark wrote to a folder, in a fixed order."""
    return sorted(f.path for f in store.get_file_info(fs.FileSelector(folder)) if f.path.endswith(".parquet"))


def _stored_tables(store: fs.FileSystem, files: list[str], rows: int):
    """The rows of some files as tables of about ``rows`` rows."""
    waiting, held = [], 0
    for name in files:
        with store.open_input_file(name) as file:
            for batch in pq.ParquetFile(file).iter_batches(batch_size=rows):
                waiting.append(batch)
                held += batch.num_rows
                if held >= rows:
                    yield pa.Table.from_batches(waiting)
                    waiting, held = [], 0
    if held:
        yield pa.Table.from_batches(waiting)


def nearest_leaders(path: str):
    """A function for ``mapInArrow`` that adds ``leader`` and ``near`` to rows with a ``vec``; the leaders lie at ``path``."""

    def run(batches):
        store, folder = file_system(path)
        table = pa.concat_tables(pq.read_table(f, filesystem=store, partitioning=None) for f in stored_files(store, folder)).sort_by("leader")
        names, centres = _longs(table["leader"]), _vectors(table["vec"], table.num_rows) if table.num_rows else None
        for batch in batches:
            none, near = np.ones(batch.num_rows, dtype=bool), np.zeros(batch.num_rows)
            leader = np.zeros(batch.num_rows, dtype=np.int64)
            if len(names) and batch.num_rows:
                vecs = _vectors(pa.chunked_array([batch["vec"]]), batch.num_rows)
                norms = np.sqrt((vecs * vecs).sum(axis=1))
                cos = _unit(vecs, norms) @ _unit(centres, np.sqrt((centres * centres).sum(axis=1))).T
                none, near, leader = norms == 0.0, cos.max(axis=1), names[cos.argmax(axis=1)]
            columns = [*batch.columns, pa.array(leader, mask=none), pa.array(near)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "leader", "near"])

    return run


def _read_pair(row, tie_cols: list[str], with_items: bool) -> SimpleNamespace:
    """The stored queries of a pair of blocks and, on request, its items."""

    def table(path: str, block: int) -> pa.Table:
        store, folder = file_system(f"{path}/block={block}")
        return pa.concat_tables(pq.read_table(f, filesystem=store, partitioning=None) for f in stored_files(store, folder))

    queries = table(row.q_path, row.qb)
    pair = SimpleNamespace(ib=row.ib, q_ids=_longs(queries["query_id"]), q_vecs=_vectors(queries["vec"], queries.num_rows))
    if with_items:
        items = table(row.i_path, row.ib)
        vars(pair).update({f"i_{c}": _longs(items[c]) for c in tie_cols}, i_vecs=_vectors(items["vec"], items.num_rows), i_bonus=items["bonus"].to_numpy())
    return pair


def _passes(batches):
    """Arrow batches of queries, put together to as many as a task holds at once."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch.num_rows
        if held >= QUERIES_AT_A_PASS:
            yield pa.Table.from_batches(waiting)
            waiting, held = [], 0
    if held:
        yield pa.Table.from_batches(waiting)


def score_stored(spec, tie_cols: list[str], path: str, shares: int, lists_path: str | None = None, n_probe: int | None = None):
    """The per-task function for ``mapInArrow``: ``share, query_id, vec`` rows with the items stored at ``path``.

    A query meets every ``shares``-th file, from number ``share`` on.  The
    task reads the items block by block and keeps only each query's best.
    Lists, where there are any, lie at ``lists_path``.
    """
    at_once = QUERIES_AT_ONCE if lists_path is None else VISITORS_AT_ONCE

    def lists() -> dict:
        if lists_path is None:
            return {}
        store, folder = file_system(lists_path)
        table = pa.concat_tables(pq.read_table(f, filesystem=store, partitioning=None) for f in stored_files(store, folder)).sort_by("list_id")
        return {"leaders": _longs(table["list_id"]), "centres": _vectors(table["vec"], table.num_rows), "boosts": table["bonus"].to_numpy()}

    def blocks(share: int, leaders: dict):
        store, folder = file_system(path)
        for table in _stored_tables(store, stored_files(store, folder)[share::shares], spec.item_block_rows):
            row = {f"i_{c}": _longs(table[c]) for c in [*tie_cols, *(["list_id"] if leaders else [])]}
            yield Items(SimpleNamespace(**row, **leaders, i_vecs=_vectors(table["vec"], table.num_rows), i_bonus=table["bonus"].to_numpy()), spec, tie_cols)

    def best(q_ids, Q, share: int, leaders: dict):
        few = [Leading(spec, q_ids[lo : lo + at_once], Q[lo : lo + at_once]) for lo in range(0, len(q_ids), at_once)]
        for items in blocks(share, leaders):
            for some in few:
                some.meet(items, n_probe)
        for some in few:
            if some.found:
                r, _, dots, cos, bonus, *ties = some.found
                yield _columns(tie_cols, some.q_ids[r], ties, dots, cos, bonus)

    def run(batches):
        leaders = lists()
        for queries in _passes(batches):
            shared, q_ids, Q = _longs(queries["share"]), _longs(queries["query_id"]), _vectors(queries["vec"], queries.num_rows)
            for share in np.unique(shared):
                mine = shared == share
                if spec.k is not None:
                    found = best(q_ids[mine], Q[mine], share, leaders)
                else:
                    found = (f for items in blocks(share, leaders) for f in _valid_pairs(spec, tie_cols, q_ids[mine], Q[mine], items))
                for columns in found:
                    yield pa.RecordBatch.from_pydict(columns)

    return run


def _columns(tie_cols: list[str], q_ids, ties, dots, cos, bonus) -> dict:
    """Result columns; a dot product of 0 has neither cosine nor score."""
    zero = dots == 0.0
    scores = {"dot": dots, "cosine": np.where(zero, np.nan, cos), "score": np.where(zero, np.nan, cos + bonus)}
    return {"query_id": q_ids} | dict(zip(tie_cols, ties)) | scores


def _valid_pairs(spec, tie_cols: list[str], q_ids, Q, items: Items):
    """Result columns of all pairs that ``spec`` admits, a bounded number of rows at a time."""
    cells_of = _every_pair if spec.min_cosine is None and spec.cosine_at_least is None else _within_bounds
    for lo in range(0, len(q_ids), QUERIES_AT_ONCE):
        ids, some = q_ids[lo : lo + QUERIES_AT_ONCE], Q[lo : lo + QUERIES_AT_ONCE]
        for r, c, dots, cos, _ in cells_of(spec, ids, some, items):
            if len(r):
                yield _columns(tie_cols, ids[r], [t[c] for t in items.ties], dots, cos, items.bonus[c])


def score_blocks(spec, tie_cols: list[str]):
    """The per-task function for ``mapInPandas``: one pair of blocks per row.

    A row holds both blocks, or the paths at which block ``qb`` of the queries
    and block ``ib`` of the items are stored.
    """

    def found(q_ids, Q, items):
        if spec.k is None:
            yield from _valid_pairs(spec, tie_cols, q_ids, Q, items)
            return
        for lo in range(0, len(q_ids), QUERIES_AT_ONCE):
            ids, some = q_ids[lo : lo + QUERIES_AT_ONCE], Q[lo : lo + QUERIES_AT_ONCE]
            r, c, dots, cos, _ = _ranked(spec, ids, some, items, None)
            if len(r):
                yield _columns(tie_cols, ids[r], [t[c] for t in items.ties], dots, cos, items.bonus[c])

    def run(batches):
        block, items = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if hasattr(row, "q_path"):
                    row = _read_pair(row, tie_cols, with_items=row.ib != block)
                q_ids = np.asarray(row.q_ids, dtype=np.int64)
                if len(q_ids) == 0 or (row.ib != block and len(row.i_bonus) == 0):
                    continue
                if row.ib != block:
                    # The queries of one item block follow each other.
                    block, items = row.ib, Items(row, spec, tie_cols)
                Q = np.asarray(row.q_vecs, dtype=np.float64).reshape(len(q_ids), -1)
                frames, rows = [], 0
                for columns in found(q_ids, Q, items):
                    frames.append(pd.DataFrame(columns))
                    rows += len(frames[-1])
                    if rows >= ROWS_PER_FRAME:
                        yield pd.concat(frames, ignore_index=True)
                        frames, rows = [], 0
                if frames:
                    yield pd.concat(frames, ignore_index=True)

    return run


# Functions run inside Python tasks are shipped by value, so executors need
# numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
