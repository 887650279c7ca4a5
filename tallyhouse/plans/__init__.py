"""The jobs. Each takes a session and a data folder and returns a DataFrame.

A job that stores something also takes the folder to publish to; without one, it publishes to a new store
in the cluster's scratch space. Beside each job stand the DataFrame transforms that it is made of.
"""
