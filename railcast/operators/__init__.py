"""DataFrame operators that Spark does not provide directly."""
