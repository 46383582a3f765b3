from cinderband.cli import main

main()
