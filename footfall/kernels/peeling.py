"""Graph peeling: propagate cascading item removals locally within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def propagate_removals(items: pa.Table) -> pa.Table:
    """Append a boolean `falling` column that marks items for removal.

    An item is removed if its `slack` is at most 0 after subtracting the weights of its removed `sources`.
    Removals only propagate between items in this table.
    """
    sources = items["sources"].combine_chunks()
    src_ids, weights = sources.flatten().flatten()
    src_indices = (
        pc.index_in(src_ids, items["iid"].combine_chunks())
        .fill_null(len(items))
        .to_numpy()
    )
    src_order = np.argsort(src_indices)
    offsets = np.searchsorted(src_indices[src_order], np.arange(len(items) + 1))
    dst_indices = pc.list_parent_indices(sources).to_numpy()[src_order]
    weights = weights.to_numpy()[src_order]

    slack = items["slack"].to_numpy().copy()
    is_removed = slack <= 0
    stack = np.flatnonzero(is_removed & (np.diff(offsets) > 0)).tolist()
    while stack:
        src = stack.pop()
        neighbors = dst_indices[offsets[src] : offsets[src + 1]]
        slack[neighbors] -= weights[offsets[src] : offsets[src + 1]]
        newly_removed = neighbors[(slack[neighbors] <= 0) & ~is_removed[neighbors]]
        is_removed[newly_removed] = True
        stack += set(newly_removed.tolist())
    return items.append_column("falling", [is_removed])
