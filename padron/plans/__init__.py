"""The jobs of the directory. Each public function takes a SparkSession and
the folder of input tables (plus parameters) and returns a DataFrame; the
`*_frame` variants take DataFrames so jobs compose."""
