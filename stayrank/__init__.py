"""stayrank: a Spark-native ranking build for lodging metasearch.

The package cleans provider listings and their prices, reviews, services,
images and action logs; links listings to canonical hotels; clusters hotels
by location; scores them on reviews, price and service; and answers ranked
location queries over the resulting hotel table.  Every operator is a
function from DataFrames to a DataFrame built on Spark SQL built-ins.
"""

from stayrank.config import RankConfig

__all__ = ["RankConfig"]
