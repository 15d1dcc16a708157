"""Join pings to a lookup table that is much smaller but still grows with the fleet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

from consort.operators.skew import Sampler, find_hot_keys
from consort.sources.schemas import SIM, TIME
from consort.sources.scratch import checkpointed

BROADCAST_BYTES_SETTING = "spark.consort.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH_TYPES = (IntegralType, DoubleType, BooleanType, DateType, TimestampType)
_MEASURABLE_TYPES = (*_FIXED_WIDTH_TYPES, StringType)
_BYTES_PER_FIELD = 8
_SALT = "_salt"


class Lookup:
    """A table of string or fixed-width columns that is checkpointed and sized before joining.

    Spark cannot reliably estimate the size of a derived table, so it would shuffle all pings
    before discovering that a broadcast join was possible.

    Attributes:
        rows: The checkpointed table.
        is_small: Whether it is within the broadcast threshold.
    """

    def __init__(self, rows: DataFrame) -> None:
        if not all(
            isinstance(field.dataType, _MEASURABLE_TYPES) for field in rows.schema
        ):
            raise TypeError(
                "a lookup's columns must be text or have a fixed width to be measured"
            )
        max_bytes = rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self.rows = checkpointed(rows)
        string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
        row_bytes = (
            octet_length(concat_ws("", *string_cols))
            + (len(rows.columns) + 1) * _BYTES_PER_FIELD
        )
        self.is_small = (self.rows.agg(F.sum(row_bytes)).first()[0] or 0) <= int(
            max_bytes
        )

    def join_to(
        self,
        pings: DataFrame,
        on: Sequence[str] = (SIM,),
        how: str = "inner",
        probe: Sampler | None = None,
    ) -> DataFrame:
        """Join ``pings`` to this table, by broadcast if it is small or else by a salted shuffle.

        Args:
            how: 'inner' or any left join type.
            probe: Sampler used to detect hot keys instead of sampling ``pings``.
        """
        if self.is_small:
            return pings.join(broadcast(self.rows), list(on), how)
        hot_keys = find_hot_keys(pings, on, TIME, probe)
        if hot_keys is None:
            return pings.join(self.rows, list(on), how)

        # Only hot keys are salted, so the table barely grows. Duplicate pings share a salt, but
        # AQE can still split their partition because no later step can reuse this partitioning.
        salted = pings.withColumn(_SALT, pmod(F.hash(TIME), hot_keys.salts))
        replicated = self.rows.withColumn(
            _SALT, explode(sequence(lit(0), hot_keys.salts - 1))
        )
        return salted.join(replicated, [*on, _SALT], how).drop(_SALT)
