"""Column expressions shared by the operators and jobs."""

from clicklens.functions.parsing import (json_object, json_member,
                                         lenient_date, strict_integer)
from clicklens.functions.text import (field_at, join_fields, split_fields,
                                      split_words)
from clicklens.functions.time import (epoch_millis, epoch_seconds,
                                      hour_bucket_name)

__all__ = [
    "json_object", "json_member", "lenient_date", "strict_integer",
    "field_at", "join_fields", "split_fields", "split_words",
    "epoch_millis", "epoch_seconds", "hour_bucket_name",
]
