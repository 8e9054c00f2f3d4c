"""Model training and inference. Examples are rows with a ``label`` and a ``features`` array.

Each pass over the data is a Spark job, and only model-sized aggregates are collected to the driver.
"""
