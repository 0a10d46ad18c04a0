"""Table operators shared by the warehouse jobs."""

from starmart.operators.joins import bounded_broadcast, lookup_join, null_safe_pair_join
from starmart.operators.keys import with_dense_key

__all__ = ["bounded_broadcast", "lookup_join", "null_safe_pair_join", "with_dense_key"]
