"""flowlens: supply-chain risk exposure of trade flows, built on Spark DataFrames.

Given bilateral trade flows, a list of goods flagged by origin country, a map
from goods to product-code prefixes, a country table and bloc membership, the
package matches flows to flagged (origin, good) pairs by exporter and product
code prefix and reports value and weight per importer, origin, good and bloc.
"""

from flowlens.config import DEFAULT, PARITY, ExposureConfig

__all__ = ["DEFAULT", "PARITY", "ExposureConfig"]
