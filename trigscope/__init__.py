"""trigscope: trigger studies on collision-event tables with Spark DataFrames.

Events are rows, particle collections are arrays of structs, histograms are
sparse tables of (selection, histogram, bin) counts.  Every job is a plain
DataFrame plan, so Catalyst prunes columns, pushes filters into the Parquet
scan and runs the histogram fill as a partial + final hash aggregate.
"""

__version__ = "0.1.0"
