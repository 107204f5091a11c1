-- Each bracket with its youngest and oldest age.
SELECT *
FROM (
    VALUES ('<18', -10000, 17), ('18-24', 18, 24), ('25-34', 25, 34), ('35-44', 35, 44),
        ('45-54', 45, 54), ('55-64', 55, 64), ('65+', 65, 10000)
) brackets(bracket, youngest, oldest)
