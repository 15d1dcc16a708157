"""Views of individual report steps, for debugging missing rows and unexpected values.

Each view applies one report rule to a whole table and returns the result alongside its inputs,
reusing the report's own implementation where one exists.
"""
