"""Parking violations per street segment, counted per year, with a trend.

The library reads raw segment and violation records (CSV text, or tables
holding CSV fields as text), normalises dates, boroughs, house numbers and
street names, assigns each violation to at most one street segment by name,
borough and odd/even house-number range, and reports every segment's yearly
counts with a least-squares slope. Every step is a DataFrame function built
from Spark's own expressions.
"""

__version__ = "0.1.0"
