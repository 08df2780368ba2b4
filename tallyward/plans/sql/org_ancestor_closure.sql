SELECT unit_uid, chain[1] AS ancestor_uid, CAST(len(chain) - 1 AS INT) AS distance FROM ${parent_walks}
