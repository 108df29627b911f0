"""gridlens: fleet energy telemetry on Spark.

Turns raw smart-meter, solar-inverter, weather and analog captures into typed
time-series tables, rolls them up into fixed blocks, and derives fleet reports
(daily totals, cost, PV savings, power graphs) and car-charging decisions.

Every operator takes and returns DataFrames; nothing collects data to the
Spark driver. Times are UTC instants; local calendar work uses the sites'
time zone (Europe/Amsterdam by default).
"""

__version__ = "0.1.0"
