"""The jobs, one package per business area.

A job is a function of a session and a source that returns a DataFrame. A job that stores something also takes a
`workspace`; without one it works in a new folder under the cluster's shared folder. Beside most jobs' code lies a
`.sql` file that states the same result independently, in DuckDB's dialect, and the tests compare the two.
"""
