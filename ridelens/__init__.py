"""Ride-hailing driver analytics on Spark DataFrames.

The library answers four questions about a driver fleet from three raw tables
(a driver roster, one row per ride, and a log of ride stages):

1. What is each driver worth?  Fares, lifetime value, concentration curve.
2. What explains that value?  Per-driver features, correlation screens, regression.
3. Which groups of drivers differ?  Bands, day parts, ANOVA, Tukey comparisons.
4. How long does a driver stay?  Term elimination, cross-validated polynomial
   models and a projection of mean lifetime.

Every operator is a function from DataFrames to DataFrames.  Data narrows in
three steps: events -> one row per ride -> one row per driver -> small result
tables, so the heavy work is a handful of partially aggregated shuffles.
"""

__version__ = "0.1.0"
