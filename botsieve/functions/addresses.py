"""Synthetic client addresses for click streams keyed by numeric user ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_to_ip(user_id: Column, prefix: str = "172.10") -> Column:
    """``prefix.(id div 255).(id mod 255)``; the base is 255, so id 255 gives ``prefix.1.0``.

    A null id gives a null address.
    """
    uid = user_id.cast("long")
    high = F.call_function("div", uid, F.lit(255))
    low = F.pmod(uid, F.lit(255))
    return F.when(
        uid.isNotNull(),
        F.concat(F.lit(prefix + "."), high.cast("string"), F.lit("."), low.cast("string")),
    )
