"""The listing jobs, by subject.

In each package, ``jobs`` holds the entry points: functions of a session and a folder of input tables. Those
that write also take an ``output_dir``. The other modules work on DataFrames and can be used on their own.
"""
