"""The jobs and reports, by subject.

A job takes a session and the folder of the source tables, and returns its main result. One that
also writes files takes ``output_dir``; without it, they go to a new folder in the shared workspace.
A ``.sql`` file of the same name states the job's result independently, for the tests.
"""
