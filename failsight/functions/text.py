"""Account-name normalisation.

Spark has no Unicode compatibility normalisation (NFKC) or full case
folding, so this is one of the few Python steps: a vectorised pandas UDF,
applied to distinct names only (never to raw events).
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's functions to Python workers by value, so executors
# need no copy of the package to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_name(name: str | None) -> str | None:
    """NFKC normalisation, then trimming white space, then full case folding."""
    if name is None:
        return None
    return unicodedata.normalize("NFKC", name).strip().casefold()


@F.pandas_udf(T.StringType())
def canonical_user(names: pd.Series) -> pd.Series:
    return names.map(canonical_name, na_action="ignore")
