SELECT (SELECT count(*) FROM foods) AS foods,
       (SELECT count(*) FROM nutrients) AS nutrients,
       (SELECT count(*) FROM categories) AS categories
