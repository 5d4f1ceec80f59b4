"""Field-by-field comparison of two rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when


def differing_fields(left: Column, right: Column, field_names: Iterable[str]) -> Column:
    """Return the sorted names of the fields that differ between two structs, using null-safe equality."""
    return array_compact(
        array(
            *(
                when(~left[name].eqNullSafe(right[name]), name)
                for name in sorted(field_names)
            )
        )
    )
