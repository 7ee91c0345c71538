"""Payment methods and their finance reporting buckets."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at

from closebook.functions.columns import ColumnOrName, classify
from closebook.functions.text import in_ci, normalize_text

# Report column -> the payment methods that it sums.
METHOD_BUCKETS = {
    "cod": ("Cash On Delivery",),
    "bkash": ("Bkash",),
    "online": ("Cbl", "Cheque", "Partner_wallet", "Ssl", "Transfer"),
    "platform_credit": ("Bonus", "Wallet"),
    "platform_pay": ("PlatformPay",),
}
KNOWN_METHODS = tuple(
    method for methods in METHOD_BUCKETS.values() for method in methods
)
OTHER_BUCKET = "other"


def is_cash(method: ColumnOrName = "method") -> Column:
    return in_ci(method, METHOD_BUCKETS["cod"])


def is_bonus(method: ColumnOrName = "method") -> Column:
    """Return whether a payment was made with platform-granted credit."""
    return in_ci(method, ["Bonus"])


def method_bucket(method: ColumnOrName = "method") -> Column:
    """Return a method's reporting bucket; unknown and null methods map to ``OTHER_BUCKET``."""
    return classify(
        (
            (in_ci(method, methods), bucket)
            for bucket, methods in METHOD_BUCKETS.items()
        ),
        OTHER_BUCKET,
    )


def normalize_method(method: ColumnOrName = "method") -> Column:
    """Return the canonical name of ``method``, ignoring case, control characters and leading or trailing spaces."""
    canonical_names = create_map(
        *(lit(text) for name in KNOWN_METHODS for text in (name.lower(), name))
    )
    return try_element_at(canonical_names, normalize_text(method))
