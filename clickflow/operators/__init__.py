"""DataFrame operators: range joins, top-k, window helpers, partitioning, user functions."""

from clickflow.operators.rangejoin import range_join, range_join_next, widen_to_next, bounded_broadcast
from clickflow.operators.topk import top_k, top_n_per_group, rank_within
from clickflow.operators.windows import (
    ordered_window, window_rank, window_row_number, window_dense_rank, window_running,
    window_first_value, window_last_value, window_lag, window_lead,
    window_partition_agg, window_global_agg, global_row_number, row_number_within, shifted_within,
)
from clickflow.operators.once import compute_once
from clickflow.operators.partitioning import repartition_by_key, partition_profile
from clickflow.operators.udfs import register_upper, register_mean, mean_udaf

__all__ = [
    "range_join", "range_join_next", "widen_to_next", "bounded_broadcast",
    "top_k", "top_n_per_group", "rank_within",
    "ordered_window", "window_rank", "window_row_number", "window_dense_rank", "window_running",
    "window_first_value", "window_last_value", "window_lag", "window_lead",
    "window_partition_agg", "window_global_agg", "global_row_number", "row_number_within", "shifted_within",
    "compute_once", "repartition_by_key", "partition_profile",
    "register_upper", "register_mean", "mean_udaf",
]
