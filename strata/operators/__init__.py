"""Table operators: ``DataFrame -> DataFrame`` building blocks of the warehouse."""

from strata.operators.dedup import keep_latest
from strata.operators.validity import derive_end_dates, current_rows
from strata.operators.surrogate import number_within, with_dense_key, with_ntile
from strata.operators.lookup import HotKeys, skew_safe_join, hot_keys, hot_keys_of, will_broadcast
from strata.operators.topk import top_k_with_ties
from strata.operators.materialize import materialize

__all__ = [
    "keep_latest", "derive_end_dates", "current_rows", "with_dense_key", "with_ntile", "number_within",
    "HotKeys", "skew_safe_join", "hot_keys", "hot_keys_of", "will_broadcast", "top_k_with_ties",
    "materialize",
]
