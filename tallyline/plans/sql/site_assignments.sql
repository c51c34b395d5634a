-- uses: listing_owners
SELECT * FROM listing_owners
