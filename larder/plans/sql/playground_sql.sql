SELECT * FROM foods QUALIFY rank() OVER (ORDER BY id) <= 10
