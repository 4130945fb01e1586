"""Every job and report as a function of a session and a folder of extracts, with standing dates.

A query that has to store something does so in a temporary warehouse. Where SQL can state a
query's result, a file of the same name in ``sql/`` does, and the tests compare the two.
"""
