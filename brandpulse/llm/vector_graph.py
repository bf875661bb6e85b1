"""A hierarchical navigable small-world graph over a block of vectors, searched many queries at a time.

Vectors are unit vectors in random order.  The first ``1 / DEGREE`` of them form the layer above, and so
on up to a few.  A search starts at the top, follows the best neighbours down, and keeps a beam of
the best vectors seen in the lowest layer.
"""

from __future__ import annotations

import numpy as np

DEGREE = 12
WIDTH = 2 * DEGREE


def _beam_search(links, vectors, queries, entries, beam: int, spread: int = 4):
    """The ``beam`` best vectors reached from ``entries`` for every query, best first; -1 where there are fewer."""
    count = len(queries)
    seen = np.zeros((count, len(links)), dtype=bool)
    ids = np.full((count, beam), -1)
    near = np.full((count, beam), -np.inf, dtype=np.float32)
    waiting = np.zeros((count, beam), dtype=bool)
    active, fresh = np.arange(count), entries
    while len(active):
        # Look at each new neighbour once.
        fresh = np.sort(fresh, axis=1)
        new = (fresh >= 0) & ~seen[active[:, None], fresh]
        new[:, 1:] &= fresh[:, 1:] != fresh[:, :-1]
        row, column = np.nonzero(new)
        reached = fresh[row, column]
        seen[active[row], reached] = True
        score = np.full(fresh.shape, -np.inf, dtype=np.float32)
        score[row, column] = np.einsum("ij,ij->i", vectors[reached], queries[active[row]])
        # The beam keeps the best of old and new.
        score = np.concatenate([near[active], score], axis=1)
        best = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
        near[active] = np.take_along_axis(score, best, axis=1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], fresh], axis=1), best, axis=1)
        waiting[active] = np.take_along_axis(np.concatenate([waiting[active], new], axis=1), best, axis=1)
        # Next come the neighbours of the best vectors whose own neighbours have not been looked at.
        active = active[waiting[active].any(axis=1)]
        order = np.where(waiting[active], near[active], -np.inf)
        width = min(spread, beam)
        step = np.argpartition(-order, width - 1, axis=1)[:, :width]
        usable = np.take_along_axis(waiting[active], step, axis=1)
        waiting[active[:, None], step] = False
        fresh = links[np.take_along_axis(ids[active], step, axis=1)]
        fresh = np.where(usable[:, :, None], fresh, -1).reshape(len(active), width * links.shape[1])
    order = np.argsort(-near, axis=1, kind="stable")
    near = np.take_along_axis(near, order, axis=1)
    return np.where(np.isfinite(near), np.take_along_axis(ids, order, axis=1), -1), near


def _choose(vectors, ids, near, most: int):
    """Up to ``most`` neighbours out of candidates: first those nearer to the vector than to any chosen one."""
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)
    valid = np.isfinite(near)
    own = vectors[ids]
    between = own @ own.transpose(0, 2, 1)
    crowd = np.full(near.shape, -np.inf, dtype=np.float32)
    apart = np.zeros(near.shape, dtype=bool)
    for place in range(near.shape[1]):
        apart[:, place] = valid[:, place] & (near[:, place] > crowd[:, place])
        crowd = np.where(apart[:, place, None], np.maximum(crowd, between[:, place]), crowd)
    first = np.argsort(np.where(apart, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :most]
    chosen = np.where(np.take_along_axis(valid, first, axis=1), np.take_along_axis(ids, first, axis=1), -1)
    return np.pad(chosen, ((0, 0), (0, max(0, most - chosen.shape[1]))), constant_values=-1)


def _link(links, vectors, new, ids, near) -> None:
    """Connect ``new`` vectors with the best of their candidates, in both directions."""
    chosen = _choose(vectors, ids, near, DEGREE)
    links[new, :DEGREE] = chosen
    source, place = np.nonzero(chosen >= 0)
    target, source = chosen[source, place], new[source]
    score = np.einsum("ij,ij->i", vectors[target], vectors[source])
    order = np.lexsort((-score, target))
    target, source = target[order], source[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    target, source, rank = target[rank < WIDTH], source[rank < WIDTH], rank[rank < WIDTH]
    touched, row = np.unique(target, return_inverse=True)
    offered = np.full((len(touched), rank.max(initial=0) + 1), -1)
    offered[row, rank] = source
    offered = np.concatenate([links[touched], offered], axis=1)
    near = np.einsum("ijk,ik->ij", vectors[offered], vectors[touched])
    twice = (offered[:, :, None] == offered[:, None, :]) & np.tri(offered.shape[1], k=-1, dtype=bool)
    links[touched] = _choose(vectors, offered, np.where((offered >= 0) & ~twice.any(axis=2), near, -np.inf), WIDTH)


def build_graph(vectors: np.ndarray, beam: int = 32, batch: int = 512) -> np.ndarray:
    """The neighbours of every vector in every layer, lowest layer first, -1 where there are fewer."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * DEGREE:
        sizes.append(-(-sizes[-1] // DEGREE))
    graph = np.full((len(sizes), len(vectors), WIDTH), -1, dtype=np.int32)
    for layer in reversed(range(len(sizes))):
        done, links = 0, graph[layer]
        while done < sizes[layer]:
            new = np.arange(done, min(done + min(batch, max(done, 2 * DEGREE)), sizes[layer]))
            # Candidates are the vectors already in the layer and the others of the batch.
            near = (vectors[new] @ vectors[new].T).astype(np.float32)
            np.fill_diagonal(near, -np.inf)
            most = min(DEGREE, len(new))
            ids = np.argpartition(-near, most - 1, axis=1)[:, :most]
            near = np.take_along_axis(near, ids, axis=1)
            ids = ids + done
            if done:
                entries = _descend(graph, vectors, vectors[new], layer)
                found = _beam_search(links, vectors, vectors[new], np.where(entries < done, entries, 0), beam)
                ids, near = (np.concatenate(pair, axis=1) for pair in zip(found, (ids, near), strict=True))
            _link(links, vectors, new, ids, near)
            done = new[-1] + 1
    return graph


def _descend(graph, vectors, queries, layer: int) -> np.ndarray:
    entries = np.zeros((len(queries), 1), dtype=np.int64)
    for above in range(len(graph) - 1, layer, -1):
        entries = _beam_search(graph[above], vectors, queries, entries, 4)[0]
    return entries


def search_graph(graph: np.ndarray, vectors: np.ndarray, queries: np.ndarray, beam: int):
    """The ``beam`` nearest vectors found for each query and their cosines, best first."""
    return _beam_search(graph[0], vectors, queries, _descend(graph, vectors, queries, 0), min(beam, len(vectors)))
