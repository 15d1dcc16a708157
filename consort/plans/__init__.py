"""The report and the analyses around it.

Every query is a function of a session and the sources, and returns a DataFrame. Those that
depend on the run date or on the report's rules also take a ``ReportSettings``. The ``sql`` folder
states each query once more in plain SQL, which the tests compare it with.
"""
