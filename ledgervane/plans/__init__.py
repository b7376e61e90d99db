"""The jobs.

A job takes a session and the folder of the input tables, and returns its result. One that stores
tables also takes an `output_dir`. Beside each job stands the function from DataFrames to a
DataFrame that does its work, and a `.sql` file that states the same result in plain SQL.
"""
