"""Jobs of ``(spark, root)``: read the input tables under ``root`` and return a
DataFrame.  Each module also holds DuckDB SQL stating what its jobs return,
used by the tests as an independent statement of the result."""
