-- The businesses of the study area.
SELECT * FROM businesses
WHERE city IN (
    'Philadelphia', 'New Orleans', 'Tampa', 'Nashville', 'Tucson',
    'Indianapolis', 'Reno', 'Santa Barbara', 'Saint Louis', 'Boise'
)
