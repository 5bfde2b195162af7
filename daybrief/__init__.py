"""daybrief: hourly, frequently restated readings turned into checked daily facts and verdicts.

Every operator takes and returns Spark DataFrames; nothing is collected to the driver.
The weather preset (``daybrief.weather``) holds the column names, bands, limits and wording.
"""

__all__ = ["weather"]
