"""Build column expressions from small Python collections."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map of the given DDL type. Spark constant-folds it; ``lit`` rejects maps and structs."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])
