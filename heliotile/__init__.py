"""heliotile: Spark jobs for rooftop-solar panel analytics over a city grid of tiles.

The package turns raw deliveries (tile snapshots, district borders, statistics
sheets, module prices, a charging-station register, 3D building surfaces,
detected roof outlines and map-raster responses) into a tile-by-year panel,
trains and explains two-stage adoption models with MLlib, and runs multi-year
what-if forecasts.  Every job is a DataFrame plan; Python runs on executors
only in Arrow-batched pandas functions where built-in expressions cannot say
what is needed.

Layout:
  sources/    table readers and file sources/sinks
  functions/  Column -> Column helpers (cleaning, projection, geometry, gates)
  operators/  DataFrame -> DataFrame building blocks (spatial joins, windows,
              statistics, models)
  plans/      the named jobs, each a function of (spark, data_dir)
  streaming/  upsert of tile deliveries, batch and Structured Streaming
"""

__version__ = "0.1.0"
