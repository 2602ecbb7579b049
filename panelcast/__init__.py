"""Date recovery, profiling and forecasting of masked daily counts on Apache Spark."""
