"""Jobs: each is a function of (spark, root) that reads the tables under
``root`` and returns its result as a DataFrame; several also define the
DuckDB SQL that states that result."""
