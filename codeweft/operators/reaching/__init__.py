"""Reaching-definitions analysis that accounts for scopes, branches and loops.

``names`` resolves each name to a variable, ``flow`` builds the control-flow graph between
statements, and ``definitions`` combines the two to find the definitions that reach each read.
"""
