"""brisa: data wrangling and daily time-series work as Spark jobs.

The package turns raw sales and rental-listing tables into clean, forecast-ready
data: profiling, de-duplication, rule-based imputation, joins and summaries,
power transforms, daily resampling with moving averages, lags and holiday flags,
time-series diagnostics and a mean baseline forecast.  Every function takes and
returns Spark DataFrames and works on one series or on many at once (``by``).
"""

__version__ = "0.1.0"
