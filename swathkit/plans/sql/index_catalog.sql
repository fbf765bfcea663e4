SELECT * FROM placed_granules
