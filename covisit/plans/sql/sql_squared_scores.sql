-- Every stored profile with its scores squared, items and order kept.
SELECT "user", day,
       list_transform(interactions, lambda x: {'item': x.item, 'score': CAST(x.score AS DOUBLE) * CAST(x.score AS DOUBLE)}) AS squared
FROM profile_store
