"""Text normalization for comparing customer names.

Spark has no Unicode normalization function, so canonical composition runs in
a vectorized pandas UDF (Arrow batches). Callers apply it to distinct names
only, which keeps the Python work proportional to the number of names.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalized_name(name: Column | str) -> Column:
    """Name after NFC composition, white-space trimming and collapsing, and lower-casing.

    Accents are kept, so 'é' and 'e' still differ. The UDF is defined here,
    self-contained, so it is shipped to the Python workers by value and needs
    no installed copy of this package there.
    """

    @F.pandas_udf(T.StringType())
    def normalize(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(
            lambda t: " ".join(ud.normalize("NFC", t).split()).lower(), na_action="ignore"
        )

    c = F.col(name) if isinstance(name, str) else name
    return normalize(c)
