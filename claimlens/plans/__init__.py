"""Reports, by business area. They read a `Tables` bundle, return a DataFrame and change nothing.

In each area, `queries` offers the reports as functions of a session and a data folder.
"""
