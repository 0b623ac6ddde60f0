"""The jobs.

A job is a function of a session and a data folder that returns a DataFrame. Jobs that keep tables
or exports also take an output folder. Beside a job's module lies a `.sql` file that states its
result independently, where SQL can; see `brackish.sql_specs`.
"""
